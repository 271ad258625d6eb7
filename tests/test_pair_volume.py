"""Jobs that can generate more pairs than input rows must not shuffle those pairs. All sequences are synthetic."""

import random

import pytest

from kinmer.operators import tiles
from kinmer.plans import calibration
from tests.brute_force import assert_same_rows, collect_rows


def get_post_search_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("FlatMapGroupsInArrow")[0]
    )


def fail_if_called(monkeypatch, module, name: str) -> None:
    monkeypatch.setattr(
        module, name, lambda *_, **__: pytest.fail(f"{name} shuffles a row per pair")
    )


def test_recall_curve_aggregates_pairs_within_tiles(spark, data_dir, monkeypatch):
    expected = collect_rows(calibration.lsh_recall_curve(spark, data_dir))
    monkeypatch.setattr(tiles, "PART_WEIGHT", 2_000)
    fail_if_called(monkeypatch, calibration, "pick_pairs")
    assert_same_rows(calibration.lsh_recall_curve(spark, data_dir), expected)


@pytest.fixture
def checkpointed_plans(spark, monkeypatch) -> list[str]:
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    return plans
