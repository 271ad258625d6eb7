"""Test that connected components keeps only one iteration on disk, regardless of the iteration count."""

import random

from kinmer.operators import components
from tests.disk_use import ShuffleFileTracker


def test_long_chain_retains_only_edge_and_result_checkpoints(spark, monkeypatch):
    checkpointed_dfs = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    monkeypatch.setattr(components, "LINKS_PER_TASK", 200)
    nodes = random.Random(1).sample(range(300), 300)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), *((n, n) for n in range(900))], "a long, b long"
    )

    shuffle_tracker = ShuffleFileTracker(spark)
    components_df = components.connected_components(edges_df, "a", "b")
    assert sorted(map(tuple, components_df.collect())) == [(n, 0) for n in range(300)]
    assert len(checkpointed_dfs) == 2
    assert checkpointed_dfs[0].count() == 299
    assert shuffle_tracker.shrink_below(1000)
