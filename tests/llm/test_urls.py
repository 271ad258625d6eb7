import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import patch

import pytest

from kinmer.llm import urls
from kinmer.operators import skew
from kinmer.workspace import ensure_checkpoint_dir
from tests.llm.corpus import random_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, is_bad boolean"
RULE_SCHEMA = "host string, path string, verdict string"

# Synthetic URLs mapped to their expected host, path and matching rule.
RULE_CASES = {
    "https://WWW.Example.NET/en/A?x=/de/#y": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
    ),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
    "http://net/": ("net", "/", "net/"),
    "http://planet/": ("planet", "/", None),
    "http://example.net": ("example.net", "", None),
    "http://example.net?/en/": ("example.net", "", None),
    "http://example.net:80/": ("example.net:80", "/", None),
    "a\nb://É.example.com/de/\n://x.org/fr/": (
        "É.example.com",
        "/de/\n://x.org/fr/",
        "example.com/de/",
    ),
    "://a.b.org/fr/" + "deep/" * 5000: ("a.b.org", "/fr/" + "deep/" * 5000, "org/fr/"),
    "example.net/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def test_filter_page_urls_applies_longest_rule_and_learns_from_content(spark, tmp_path):
    article, spam = (
        f"<script>{{}}();</script><p>{random_text(1, 200)}</p>",
        f"<p>{'buy$$$ now### ' * 100}</p>",
    )
    pages = [(page_id, url, article) for page_id, url in enumerate(RULE_CASES)]
    pages += [
        pages[0],
        (None, None, None),
        (50, "http://shop.test/about", "<" * 100_000),
    ]
    pages += [
        (100 + n, f"http://shop.test/deal/{n}", spam if n < 12 else None)
        for n in range(15)
    ]
    pages += [(200 + n, f"http://shop.test/blog/{n}", article) for n in range(15)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, url string, html string")
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")

    classified = urls.filter_page_urls(spark, str(tmp_path)).collect()
    assert Counter(row.page_id for row in classified) == Counter(
        page[0] for page in pages
    )
    by_id = {row.page_id: row for row in classified}
    verdicts = {host + path: verdict for host, path, verdict in urls.RULES}
    for page_id, (host, path, rule) in enumerate(RULE_CASES.values()):
        assert by_id[page_id][1:5] == (host, path, rule, verdicts.get(rule, "allow"))
    assert {(by_id[100 + n].template, by_id[100 + n].verdict) for n in range(15)} == {
        ("/deal/*", "block")
    }
    assert {by_id[page_id].verdict for page_id in [50, *range(200, 215)]} == {"allow"}


def reference_path_templates(
    paths: list[tuple[list[str], bool | None]], template: str = "", depth: int = 0
) -> dict[str, tuple]:
    """Return each path's template and purity from an in-memory prefix tree (minimum support 5, smoothing 2)."""
    labels = [
        is_bad
        for segments, is_bad in paths
        if len(segments) == depth and is_bad is not None
    ]
    leaf = template, (sum(labels) + 1) / (len(labels) + 2)
    leaves = {
        "/" + "/".join(segments): leaf
        for segments, _ in paths
        if len(segments) == depth
    }
    children = defaultdict(list)
    branches = defaultdict(list)
    for path in paths:
        if len(path[0]) > depth:
            children[path[0][depth]].append(path)
    label_stats = {
        segment: (
            sum(is_bad is not None for _, is_bad in child_paths),
            segment,
            sum(is_bad is True for _, is_bad in child_paths),
        )
        for segment, child_paths in children.items()
        if len(child_paths) >= 5
    }
    for segment, child_paths in children.items():
        branch_name = segment if segment in label_stats else "*"
        if segment in label_stats and label_stats[segment][0] >= 5:
            n, _, num_bad = label_stats[segment]
            m, merge_target, target_num_bad = max(
                other
                for other in label_stats.values()
                if (2 * other[2] > other[0]) == (2 * num_bad > n)
            )
            pooled_rate = (num_bad + target_num_bad) / (n + m)
            if abs(num_bad / n - target_num_bad / m) <= 2.58 * math.sqrt(
                pooled_rate * (1 - pooled_rate) * (1 / n + 1 / m)
            ):
                branch_name = merge_target
        branches[branch_name] += child_paths
    for branch_name, child_paths in branches.items():
        leaves |= reference_path_templates(
            child_paths, f"{template}/{branch_name}", depth + 1
        )
    return leaves


def test_templates_match_reference_implementation(spark):
    rng, paths = random.Random(1), []
    for _ in range(900):
        segments = [
            rng.choice([*"aabcd", random_text(rng.random(), 1)])
            for _ in range(rng.randint(1, 4))
        ]
        paths.append(
            (
                segments,
                rng.choice(
                    [
                        None,
                        *[rng.random() < {"a": 0.9, "b": 0.8}.get(segments[-1], 0.1)]
                        * 3,
                    ]
                ),
            )
        )
    rows = [("a.test", "/" + "/".join(segments), is_bad) for segments, is_bad in paths]
    ensure_checkpoint_dir(spark)
    templates_df = urls._learn_templates(
        spark.createDataFrame(rows, "host string, shape string, is_bad boolean"), 5, 2.0
    )
    assert {
        row.shape: (row.template, row.bad_purity) for row in templates_df.collect()
    } == reference_path_templates(paths)


def test_deeply_nested_branches_take_two_passes_and_clean_up_temp_tables(spark):
    paths = [
        (["next"] * depth + ["print"], False) for depth in range(100) for _ in range(5)
    ]
    paths += [
        (["next"] * depth + ["shop", "cart"], True)
        for depth in range(100)
        for _ in range(5 * (depth % 9 == 0))
    ]
    paths += [
        (["next"] * depth + [random_text(depth, 1), "old"], None)
        for depth in range(100)
    ]
    rows = [
        ("trap.test", "/" + "/".join(segments), is_bad) for segments, is_bad in paths
    ]
    checkpoint_dir = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    with patch.object(urls, "_descend", wraps=urls._descend) as descend_spy:
        templates_df = urls._learn_templates(
            spark.createDataFrame(rows, "host string, shape string, is_bad boolean"),
            5,
            2.0,
        )
    assert descend_spy.call_count == 2 and not list(checkpoint_dir.glob("templates-*"))
    assert {
        row.shape: (row.template, row.bad_purity) for row in templates_df.collect()
    } == reference_path_templates(paths)


@pytest.mark.parametrize("broadcast_rows", [10**6, -1])
def test_templates_generalise_merge_and_smooth(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    names = [f"user{letter}" for letter in "abcdefghijklmnopqrst"]
    labelled_urls = [
        # Five bad labels are too few to block either branch; merging the two gives ten.
        *(
            (f"a.test/{section}/{n}.html", True)
            for section in ("casino", "poker")
            for n in range(5)
        ),
        *((f"a.test/news/{n}.html", n < 2) for n in range(60)),
        *((f"a.test/sport/{n}.html", n < 1) for n in range(20)),
        *((f"a.test/forum/{n}.html", n < 18) for n in range(40)),
        *((f"b.test/{name}/ads", True if name < "usern" else None) for name in names),
        *((f"b.test/{name}/home", False) for name in names),
        *((f"c.test/casino/{n}.html", True) for n in range(5)),
        ("a.test/poker/999.html", None),
        ("d.test/casino/1.html", None),
    ]
    pages_df = spark.createDataFrame(
        [(n, f"http://{url}", is_bad) for n, (url, is_bad) in enumerate(labelled_urls)],
        PAGE_SCHEMA,
    )
    classified = {
        r.host + r.path: r[4:]
        for r in urls.classify_urls(
            pages_df, spark.createDataFrame([], RULE_SCHEMA)
        ).collect()
    }
    assert (
        classified["a.test/casino/0.html"]
        == classified["a.test/poker/999.html"]
        == ("block", "/poker/*.html", 12 / 14)
    )
    assert (
        classified["a.test/sport/0.html"]
        == classified["a.test/news/5.html"]
        == ("allow", "/news/*.html", 5 / 84)
    )
    assert classified["a.test/forum/0.html"] == ("allow", "/forum/*.html", 20 / 44)
    assert classified["b.test/usert/ads"] == ("block", "/*/ads", 15 / 17)
    assert classified["b.test/usert/home"] == ("allow", "/*/home", 2 / 24)
    assert classified["c.test/casino/0.html"] == ("allow", "/casino/*.html", 7 / 9)
    assert classified["d.test/casino/1.html"] == ("allow", "/*/*", 0.5)


def test_templates_distinguish_paths_at_any_depth(spark):
    # All URLs are synthetic.
    cases = [
        (
            f"http://{host}{prefix}/user{letter}/{leaf}",
            leaf == "ads",
            (verdict, f"{prefix}/*/{leaf}"),
        )
        for host, prefix in (("a.test", "/a/b/c/d/e"), ("b.test", "/deep" * 500))
        for letter in "abcdefghijklmnopqrst"
        for leaf, verdict in (("ads", "block"), ("home", "allow"))
    ]
    pages_df = spark.createDataFrame(
        [(n, url, is_bad) for n, (url, is_bad, _) in enumerate(cases)], PAGE_SCHEMA
    )
    classified = sorted(
        urls.classify_urls(pages_df, spark.createDataFrame([], RULE_SCHEMA)).collect()
    )
    assert [(row.verdict, row.template) for row in classified] == [
        expected for *_, expected in cases
    ]


def test_handles_tied_rules_null_rules_and_empty_input(spark):
    rule_rows = [
        ("A.test", "/", "allow"),
        ("a.test", "/", "block"),
        ("a.test", "/x", None),
        (None, "/x", "allow"),
    ]
    rules_df = spark.createDataFrame(rule_rows, RULE_SCHEMA)
    pages_df = spark.createDataFrame([(1, "http://a.test/x", False)], PAGE_SCHEMA)
    assert urls.classify_urls(pages_df, rules_df).first()[3:5] == ("a.test/", "block")
    assert urls.classify_urls(pages_df.limit(0), rules_df).collect() == []
