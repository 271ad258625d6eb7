"""Allow or block URLs using curated rules, falling back to path templates learned per host.

Uses only built-in Spark expressions.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmer.llm.text import WORD_CHARACTERS
from kinmer.operators.skew import broadcast_or_salted_join, salted_join
from kinmer.workspace import ensure_checkpoint_dir, scratch_folder

# Default rules, as (host, path, verdict).
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Path parts recognisable as variable from their format alone: UUIDs, long hexadecimal ids and numbers.
VARIABLE_PART_PATTERN = (
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{12,}|[0-9]+"
)
WILDCARD = "*"
# Two branches differ significantly if their bad-page rates are more than this many standard errors apart (p = 0.01).
CRITICAL_Z_SCORE = 2.58


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased `host` after the first `://`, and the `path`. Without `://`, both are empty."""
    pattern, url = r"://([^/?#]*)([^?#]*)", F.coalesce(url, F.lit(""))
    host = F.translate(
        F.regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase
    )
    return host.alias("host"), F.regexp_extract(url, pattern, 2).alias("path")


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest `rule` matching each `host` and `path`, and its `rule_verdict`; both are null if none matches."""
    name = F.concat("domain", "path")
    domain_rules = (
        rules.dropna(subset=["host", "path", "verdict"])
        .withColumn("domain", F.translate("host", ascii_uppercase, ascii_lowercase))
        .select(
            "domain",
            F.struct(
                F.length(name).alias("length"), "verdict", name.alias("name"), "path"
            ).alias("rule"),
        )
    )
    max_labels = (
        domain_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    hosts = (
        urls.select("host")
        .distinct()
        .select("host", F.explode(domains).alias("domain"))
    )
    rules_by_host = (
        broadcast_or_salted_join(hosts, domain_rules, ["domain"], spread_by="host")
        .groupBy("host")
        .agg(F.collect_set("rule").alias("rules"))
    )
    longest_match = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"]))
    )
    joined = salted_join(
        urls, rules_by_host, ["host"], spread_by=F.struct("page_id", "path"), how="left"
    )
    return joined.withColumns(
        {"rule": longest_match["name"], "rule_verdict": longest_match["verdict"]}
    ).drop("rules")


def _sum_url_counts() -> list[Column]:
    return [F.sum(column).alias(column) for column in ("urls", "labelled", "bad")]


def _assign_branch_names(children: DataFrame, min_support: int) -> DataFrame:
    """Assign each `segment` a branch `name` under its `host` and `node`.

    Segments with fewer than `min_support` URLs become wildcards. The remaining siblings are grouped into mostly
    good and mostly bad, and the one with the most labels is each group's reference. A sibling is merged into its
    reference if a two-proportion z-test finds no significant difference between their bad-page rates.
    """
    labelled = F.col("labelled")
    bad = F.col("bad")
    reference = F.col("leader")
    pooled_rate = (bad + reference["bad"]) / (labelled + reference["labelled"])
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / labelled + 1 / reference["labelled"])
    )
    is_similar = (
        F.abs(bad / labelled - reference["bad"] / reference["labelled"])
        <= CRITICAL_Z_SCORE * standard_error
    )
    is_rare = F.col("urls") < min_support
    segment = F.col("segment")
    name = (
        F.when(is_rare, WILDCARD)
        .when(labelled < min_support, segment)
        .when(is_similar, reference["segment"])
    )

    keys = ["host", "node", "is_mostly_bad"]
    children = children.withColumn("is_mostly_bad", 2 * bad > labelled).checkpoint()
    references = (
        children.filter(~is_rare)
        .groupBy(*keys)
        .agg(F.max(F.struct(labelled, segment, bad)).alias("leader"))
    )
    with_reference = broadcast_or_salted_join(
        children, references, keys, spread_by="segment", how="left"
    )
    return with_reference.withColumn("name", name.otherwise(segment))


def _descend(paths: DataFrame, min_support: int) -> DataFrame:
    """Move as many of each path's `segments` into its `template` as one prefix-counting pass can resolve.

    The pass speculates that no branches merge, except at levels where every segment is rare. Each path advances to
    its end, or to the first branch that other subtrees are merged into, whose counts must then be recomputed.
    """
    subtree_keys = ["host", "template"]
    frequent_levels = (
        paths.select(
            *subtree_keys, "urls", F.posexplode("segments").alias("level", "segment")
        )
        .groupBy(*subtree_keys, "level", "segment")
        .agg(F.sum("urls").alias("urls"))
        .filter(F.col("urls") >= min_support)
        .groupBy(*subtree_keys)
        .agg(F.collect_set("level").alias("named"))
    )
    names = F.transform(
        "segments",
        lambda part, n: F.when(F.array_contains("named", n), part).otherwise(WILDCARD),
    )
    tentative_paths = broadcast_or_salted_join(
        paths, frequent_levels, subtree_keys, spread_by="shape", how="left"
    )
    tentative_paths = tentative_paths.withColumn("guesses", names).drop("named")

    # Identify each node by a hash of its path prefix to keep keys short for deep paths.
    def append_node_id(node_ids: Column, name: Column) -> Column:
        return F.array_append(node_ids, F.xxhash64(F.element_at(node_ids, -1), name))

    node_ids = F.aggregate(
        "guesses", F.array(F.xxhash64("template")).cast("array<long>"), append_node_id
    )
    steps = F.arrays_zip(
        F.col("segments").alias("segment"),
        F.col("guesses").alias("guess"),
        node_ids.alias("node"),
    )
    levels = (
        tentative_paths.withColumns(
            {"depth": F.size("segments"), "path_key": F.unhex(F.md5("shape"))}
        )
        .select(
            "host",
            "path_key",
            "urls",
            "labelled",
            "bad",
            "depth",
            F.posexplode(steps).alias("level", "step"),
        )
        .filter(F.col("level") < F.col("depth"))
        .select("*", "step.*")
        .drop("step")
    )
    has_children = F.bool_or(F.col("level") + 1 < F.col("depth")).alias("goes_on")
    children = levels.groupBy("host", "node", "segment", "guess").agg(
        *_sum_url_counts(), has_children
    )
    children = _assign_branch_names(children, min_support)

    branch_keys = ["host", "node", "name"]
    is_renamed = F.col("name") != F.col("guess")
    merged = (
        children.filter(is_renamed & F.col("goes_on"))
        .groupBy(*branch_keys)
        .agg(F.lit(True).alias("is_merged"))
    )
    changed_branches = (
        broadcast_or_salted_join(
            children, merged, branch_keys, spread_by="segment", how="left"
        )
        .filter(is_renamed | F.col("is_merged"))
        .select("host", "node", "segment", "name")
    )
    first_changes = (
        broadcast_or_salted_join(
            levels, changed_branches, ["host", "node", "segment"], spread_by="path_key"
        )
        .groupBy("host", "path_key")
        .agg(F.min("level").alias("stop"), F.min_by("name", "level").alias("name"))
    )
    stop_level = F.coalesce("stop", F.size("segments"))
    return (
        tentative_paths.withColumn("path_key", F.unhex(F.md5("shape")))
        .join(first_changes, ["host", "path_key"], "left")
        .withColumn(
            "template",
            F.concat_ws("/", "template", F.slice("guesses", 1, stop_level), "name"),
        )
        .withColumn("segments", F.slice("segments", stop_level + 2, F.size("segments")))
        .select(*paths.columns)
    )


def _learn_templates(urls: DataFrame, min_support: int, smoothing: float) -> DataFrame:
    """Build each host's prefix tree to full depth, and map every `host` and `shape` to its leaf template.

    Merged branches take the name of their reference segment and share one subtree, so sparse parts of a site pool
    their labels with similar parts. Each nested subtree merge costs one more pass, regardless of how many branches
    and levels lie between the merges.
    """
    paths = (
        urls.groupBy("host", "shape")
        .agg(
            F.count("*").alias("urls"),
            F.count("is_bad").alias("labelled"),
            F.count_if("is_bad").alias("bad"),
        )
        .withColumns(
            {
                "segments": F.regexp_extract_all("shape", F.lit("/([^/]*)")),
                "template": F.lit(""),
            }
        )
        .checkpoint()
    )
    spark = urls.sparkSession
    is_resolved = F.size("segments") == 0
    with scratch_folder(spark, "templates") as scratch_dir:
        resolved = [paths.filter(is_resolved)]
        while not (paths := paths.filter(~is_resolved)).isEmpty():
            # Unlike a checkpoint, writing a table resets Spark's size estimate, which would blow up with every join.
            _descend(paths, min_support).write.parquet(f"{scratch_dir}/{len(resolved)}")
            paths = spark.read.parquet(f"{scratch_dir}/{len(resolved)}")
            resolved.append(paths.filter(is_resolved))
        paths = reduce(DataFrame.unionByName, resolved).drop("segments").checkpoint()

    purity = ((F.col("bad") + smoothing / 2) / (F.col("labelled") + smoothing)).alias(
        "bad_purity"
    )
    leaves = (
        paths.groupBy("host", "template")
        .agg(*_sum_url_counts())
        .select("host", "template", purity)
    )
    return salted_join(
        paths.select("host", "shape", "template"),
        leaves,
        ["host", "template"],
        spread_by="shape",
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    max_bad_purity: float = 0.8,
    smoothing: float = 4.0,
    min_support: int = 5,
) -> DataFrame:
    """Classify pages given their `page_id`, `url` and `is_bad` label, which is null for unreviewed pages.

    Returns one row per input row: `page_id`, `host`, `path`, `rule`, `verdict` (allow or block), `template` and
    `bad_purity`. A rule (`host`, `path`, `verdict`) matches its host and all subdomains by path prefix. The longest
    match wins, and ties resolve to block. If no rule matches, a URL is blocked when its template's fraction of bad
    labels, smoothed towards 0.5 with `smoothing` pseudocounts, reaches `max_bad_purity`. A rule's verdict also
    serves as the label of the URLs it matches. Templates cover paths of any depth.

    A null URL, or one without `://`, has an empty host and path. Templates with no labels are allowed. Rules with
    a null field are ignored. Duplicate rows each count, ids may be null, other columns are ignored, and empty
    input produces no rows.
    """
    if not 0.5 < max_bad_purity <= 1 or smoothing <= 0 or min_support < 1:
        raise ValueError(
            "need 0.5 < max_bad_purity <= 1, and positive smoothing and min_support"
        )
    ensure_checkpoint_dir(pages.sparkSession)
    urls = pages.select("page_id", *split_url(F.col("url")), "is_bad").checkpoint()
    urls = (
        _apply_rules(urls, rules)
        .withColumn("is_bad", F.coalesce(F.col("rule_verdict") == "block", "is_bad"))
        .withColumn("shape", F.regexp_replace("path", VARIABLE_PART_PATTERN, WILDCARD))
        .checkpoint()
    )
    templates = _learn_templates(urls, min_support, smoothing)
    template_verdict = F.when(F.col("bad_purity") >= max_bad_purity, "block").otherwise(
        "allow"
    )
    return (
        salted_join(
            urls, templates, ["host", "shape"], spread_by=F.struct("page_id", "path")
        )
        .withColumn("verdict", F.coalesce("rule_verdict", template_verdict))
        .select("page_id", "host", "path", "rule", "verdict", "template", "bad_purity")
    )


def filter_page_urls(
    spark: SparkSession,
    data_dir: str,
    min_letters: int = 200,
    max_symbol_share: float = 0.15,
) -> DataFrame:
    """Allow or block the URL of every crawled page, using the default rules and learned path templates.

    Labels are derived from page content: a page is bad if its text, stripped of markup, has fewer than `min_letters`
    letters and digits, or if its fraction of symbols exceeds `max_symbol_share`. Pages with null HTML are unlabelled.
    """
    markup_pattern = r"(?is)<script\b.*?(?:</script>|\z)|<style\b.*?(?:</style>|\z)|<[^<>]*+>|&#?\w{1,8};|\s+"
    page_texts = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        "page_id", "url", F.regexp_replace("html", markup_pattern, "").alias("text")
    )
    page_stats = page_texts.withColumn(
        "letters", F.length(F.regexp_replace("text", f"[^{WORD_CHARACTERS}]+", ""))
    )
    is_bad = F.col("letters") < F.greatest(
        F.lit(min_letters), (1 - max_symbol_share) * F.length("text")
    )
    rules = spark.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in RULES)))
    )
    return classify_urls(
        page_stats.withColumn("is_bad", is_bad), rules.toDF("host", "path", "verdict")
    )
