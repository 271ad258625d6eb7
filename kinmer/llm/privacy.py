"""Redaction of personal data (PII) and of the terms that could be used to re-identify it.

Masking an address is not enough if a rare name next to it identifies the same person. Following Sánchez and
Batet (2016), the corpus models an attacker's background knowledge. An entity e has information content log(1 / p(e)),
and a term t reveals log(p(e, t) / (p(e) p(t))) of it, their pointwise mutual information (PMI). The ratio of PMI to
information content is the term's *disclosure*.

Most entities occur in a single text, where raw counts would flag every rare word as revealing. Single-text estimates
are therefore smoothed: the term's count is increased by the expected number of singleton words equally close to a
mention (the Good-Turing estimate). A rare name next to an address is redacted, while a distant rare word is kept.
"""

import re
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmer.llm.text import WORD_CHARACTERS
from kinmer.operators.skew import broadcast_or_salted_join, salted_join
from kinmer.workspace import ensure_checkpoint_dir, released_shuffles

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# Sort order for spans with the same start. An `uncovered` span is an identifier detected only after masking an
# adjacent span, such as a card number whose match was too long because it included an IP address's last octet.
KINDS = (*IDENTIFIER_KINDS, "name", "generalised", "removed", "uncovered")
MAX_DISCLOSURE = 0.9
# The few terms in more than this fraction of documents are pre-filtered before the shuffle. Affects performance only.
COMMON_SHARE = 1e-4
# Number of leading characters kept when generalising a term, e.g. the postcode 90210 becomes 902*.
GENERALISED_PREFIX_LENGTH = 3

# Each pattern is anchored to avoid quadratic matching time: emails are matched backwards from the @.
EMAIL_LOCAL_CHARACTERS = ascii_letters + digits + "._%+-"
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
IP_PART = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})")
CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9]+)+")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = regex.compile(f"[{WORD_CHARACTERS}]+")


class Span(NamedTuple):
    """A half-open range [start, end) of a text, measured in code points."""

    kind: str
    start: int
    end: int


def _passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def find_identifiers(text: str) -> list[Span]:
    """Find emails, IP addresses, card numbers and phone numbers, as leftmost non-overlapping matches of each kind.

    A match is discarded without a retry if an IP octet exceeds 255, a card number does not have 14 to 19 digits that
    pass the Luhn check, or a phone number does not have 10 to 15 digits.
    """
    spans, min_start = [], 0
    for match in EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(EMAIL_LOCAL_CHARACTERS)
        )
        if start < match.start():
            spans.append(Span("email", start, match.end()))
        min_start = match.end() if start < match.start() else match.start() + 1
    for match in IP_ADDRESS.finditer(text):
        if all(map(IP_PART.fullmatch, match[0].split("."))):
            spans.append(Span("ip", *match.span()))
    for match in CARD_NUMBER.finditer(text):
        if 14 <= len(number := re.sub(r"\D", "", match[0])) <= 19 and _passes_luhn(
            number
        ):
            spans.append(Span("card", *match.span()))
    for match in PHONE_NUMBER.finditer(text):
        if 10 <= len(re.sub(r"\D", "", match[0])) <= 15:
            spans.append(Span("phone", *match.span()))
    return spans


def _find_entities(text: str, names: "regex.Pattern | None") -> list[Span]:
    """Return the spans of all identifiers and protected names in a text."""
    return find_identifiers(text) + [
        Span("name", *match.span()) for match in (names.finditer(text) if names else ())
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Overwrite the spans with `#`, which cannot be part of a word or identifier."""
    characters = list(text)
    for _, start, end in spans:
        characters[start:end] = "#" * (end - start)
    return "".join(characters)


def _extract_entities_and_terms(
    text: str, names: "regex.Pattern | None"
) -> list[tuple[list[str], str, list[int]]]:
    """Return one row with the text's distinct normalised entities, its space-separated terms and their distances.

    A distance is measured in words to the nearest mention, with 1 meaning adjacent. Texts without entities give no row.
    """
    spans = _find_entities(text, names)
    if not spans:
        return []
    entities = set()
    for kind, start, end in spans:
        value = (
            re.sub(r"\D", "", text[start:end])
            if kind in ("card", "phone")
            else text[start:end].lower()
        )
        entities.add(f"{kind}:{value}")
    words = list(WORD.finditer(_mask_spans(text, spans)))
    starts = [word.start() for word in words]
    word_pos = np.arange(len(words))
    mention_pos = np.array(
        [
            -len(words),
            *sorted(bisect_left(starts, span.start) for span in spans),
            2 * len(words),
        ]
    )
    next_mention = mention_pos.searchsorted(word_pos, side="right")
    distances = np.minimum(
        mention_pos[next_mention] - word_pos,
        word_pos - mention_pos[next_mention - 1] + 1,
    )
    min_distances = {
        words[pos][0].lower(): int(distances[pos])
        for pos in np.argsort(-distances).tolist()
    }
    return [(sorted(entities), " ".join(min_distances), list(min_distances.values()))]


def _add_uncovered_spans(text: str, spans: list[Span]) -> None:
    while uncovered := find_identifiers(_mask_spans(text, spans)):
        spans += {span._replace(kind="uncovered") for span in uncovered}


def _sanitise_text(
    text: str, names: "regex.Pattern | None", can_generalise: Mapping[str, bool]
) -> tuple[str, list[Span]]:
    """Return the sanitised text and its sorted spans. `can_generalise` has an entry for each revealing term."""
    spans = _find_entities(text, names)
    if not spans:
        return text, spans
    # Detect hidden identifiers first, otherwise redacting part of one as a term would leave the rest exposed.
    _add_uncovered_spans(text, spans)
    for word in WORD.finditer(_mask_spans(text, spans)) if can_generalise else ():
        if (term := word[0].lower()) in can_generalise:
            spans.append(
                Span("generalised" if can_generalise[term] else "removed", *word.span())
            )
    _add_uncovered_spans(text, spans)
    spans.sort(key=lambda span: (span.start, KINDS.index(span.kind), span.end))

    pieces, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            generalised = text[start : start + GENERALISED_PREFIX_LENGTH] + "*"
            pieces += [
                text[cursor:start],
                generalised if kind == "generalised" else f"[{kind.upper()}]",
            ]
        cursor = max(cursor, end)
    return "".join(pieces) + text[cursor:], spans


def _generalise_term(term: Column) -> Column:
    return F.concat(F.substring(term, 1, GENERALISED_PREFIX_LENGTH), F.lit("*"))


def _find_revealing_terms_per_text(
    entity_docs: DataFrame, term_counts: DataFrame, n_docs: int, max_disclosure: float
) -> DataFrame:
    """Find revealing terms by scoring each text and its duplicates in isolation, against the text's rarest entity.

    Returns the same schema as `_find_revealing_terms`.
    """
    full_terms = term_counts.filter(~F.col("term").endswith("*"))
    n_singletons, n_occurrences = full_terms.agg(
        F.count_if(F.col("with_term") == 1), F.sum("with_term")
    ).first()
    smoothing = 2 * F.col("distance") * (n_singletons / (n_occurrences or 1))

    mentions = entity_docs.select(
        "row_no", "doc.text_hash", F.explode("entities").alias("entity")
    )
    entity_counts = mentions.groupBy("entity").agg(F.count("*").alias("with_entity"))
    text_thresholds = (
        broadcast_or_salted_join(
            mentions, entity_counts, ["entity"], spread_by="row_no"
        )
        .groupBy("text_hash")
        .agg(
            F.count_distinct("row_no").alias("copies"),
            F.min("with_entity").alias("with_entity"),
        )
        .filter(F.col("with_entity") < n_docs)
        .select(
            "text_hash",
            "copies",
            ((n_docs / F.col("with_entity")) ** (1 - max_disclosure)).alias(
                "max_spread"
            ),
        )
    )

    def reaches_threshold(doc_freq: Column) -> Column:
        """Check whether the disclosure, computed with smoothed p(t), reaches the threshold."""
        return F.greatest(doc_freq, "copies") / F.col("copies") + smoothing <= F.col(
            "max_spread"
        )

    zipped = F.arrays_zip(
        F.array_remove(F.split("terms", " "), "").alias("term"),
        F.col("distances").alias("distance"),
    )
    doc_terms = entity_docs.select(
        "row_no", "doc", "doc.text_hash", "terms", "distances"
    )
    # Skip the count lookup for terms that would stay below the threshold even if they were unique to this text.
    candidates = (
        broadcast_or_salted_join(
            doc_terms, text_thresholds, ["text_hash"], spread_by="row_no"
        )
        .select("doc", "copies", "max_spread", F.inline(zipped))
        .filter(reaches_threshold(F.lit(1)))
        .withColumn("form", F.explode(F.array("term", _generalise_term(F.col("term")))))
        .checkpoint()
    )
    counts = term_counts.withColumnRenamed("term", "form")
    counts = broadcast_or_salted_join(
        counts, candidates.select("form").distinct(), ["form"], "form", how="left_semi"
    )
    is_full_term = F.col("form") == F.col("term")
    is_revealing = reaches_threshold(F.col("with_term"))
    can_generalise = F.bool_and(is_full_term | ~is_revealing) & (
        F.length("term") > GENERALISED_PREFIX_LENGTH
    )
    return (
        broadcast_or_salted_join(
            candidates, counts, ["form"], spread_by="doc", how="left"
        )
        .groupBy("doc", "term")
        .agg(
            F.bool_or(is_full_term & is_revealing).alias("is_revealing"),
            can_generalise.alias("can_generalise"),
        )
        .filter(F.col("is_revealing"))
        .drop("is_revealing")
    )


def _find_revealing_terms(
    docs: DataFrame, entity_docs: DataFrame, max_disclosure: float, min_texts: int
) -> DataFrame:
    """Find each `term` that reaches `max_disclosure` for an entity in its `doc`, and flag if it is safe to generalise.

    p(e), p(t) and p(e, t) are the fractions of all documents containing the entity, the term, and both at any distance.
    """
    n_docs = docs.count()
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD.pattern), 0)
    )
    exploded_terms = F.explode(
        F.array_union("terms", F.transform("terms", _generalise_term))
    ).alias("term")
    occurrences = docs.select(words.alias("terms")).select(exploded_terms)
    term_counts = (
        occurrences.groupBy("term").agg(F.count("*").alias("with_term")).checkpoint()
    )

    # Deduplicate entities found in exactly the same rows (e.g. two versions of a directory page), since they have
    # the same revealing terms.
    n_terms = F.size("distances").alias("n_terms")
    mentions = entity_docs.select(
        "row_no", "doc.text_hash", n_terms, F.explode("entities").alias("entity")
    )
    entities = (
        mentions.groupBy("entity")
        .agg(
            F.count("*").alias("with_entity"),
            F.count_distinct("text_hash").alias("texts"),
            F.bit_xor(F.xxhash64("row_no")).alias("rows_hash"),
            F.max(F.struct("n_terms", "text_hash"))["text_hash"].alias("longest_text"),
        )
        .filter((F.col("texts") >= min_texts) & (F.col("with_entity") < n_docs))
        .groupBy("with_entity", "rows_hash", "longest_text")
        .agg(F.min("entity").alias("entity"))
    )

    # A term in over `max_with_term` documents stays below the threshold even if it is in all of the entity's documents.
    inverse_freq = n_docs / F.col("with_entity")
    entities = entities.withColumn(
        "max_with_term",
        F.ceil(F.col("with_entity") * inverse_freq ** (1 - max_disclosure)),
    )
    may_reveal = F.col("with_term").isNull() | (
        F.col("with_term") <= F.col("max_with_term")
    )
    entities_by_row = (
        broadcast_or_salted_join(mentions, entities, ["entity"], spread_by="row_no")
        .groupBy("row_no", "text_hash")
        .agg(
            F.collect_list(
                F.struct("entity", "with_entity", "max_with_term", "longest_text")
            ).alias("entities")
        )
        .checkpoint()
    )
    row_terms = (
        entity_docs.select("row_no", "doc", "terms")
        .join(
            entities_by_row.select(
                "row_no", F.array_max("entities.max_with_term").alias("max_with_term")
            ),
            "row_no",
        )
        .withColumn("terms", F.array_remove(F.split("terms", " "), ""))
        .select("row_no", "doc", "max_with_term", exploded_terms)
    )
    common_terms = term_counts.filter(F.col("with_term") > COMMON_SHARE * n_docs)
    prefiltered = broadcast_or_salted_join(
        row_terms, common_terms, ["term"], spread_by="row_no", how="left"
    )
    prefiltered = prefiltered.filter(may_reveal).drop("with_term").checkpoint()
    rare_terms = salted_join(
        prefiltered, term_counts, ["term"], spread_by="row_no", how="left"
    )
    rare_terms = rare_terms.filter(may_reveal).drop("max_with_term").checkpoint()

    # A pair that must co-occur in two texts also occurs outside the entity's longest text, so generate candidates from
    # the other texts and only look them up in the longest. This avoids an entity-term cross join on directory pages.
    is_deferred = (F.col("text_hash") == F.col("longest_text")) & F.lit(min_texts > 1)
    row_entities = entities_by_row.select(
        "row_no", "text_hash", F.inline("entities")
    ).filter(~is_deferred)
    columns = ["doc", "entity", "term", "with_entity", "with_term", "longest_text"]
    candidates = (
        rare_terms.join(row_entities, "row_no")
        .filter(may_reveal)
        .select(columns)
        .checkpoint()
    )
    if min_texts > 1:
        distinct_pairs = candidates.drop("doc", "with_term").distinct()
        terms_by_text = rare_terms.withColumn("longest_text", F.col("doc.text_hash"))
        longest_text_matches = salted_join(
            terms_by_text, distinct_pairs, ["longest_text", "term"], spread_by="row_no"
        )
        candidates = candidates.unionByName(
            longest_text_matches.select(columns).checkpoint()
        )

    information_content = F.log(inverse_freq)
    pmi = information_content + F.log(
        F.col("together") / F.greatest("with_term", "together")
    )
    revealing = (
        candidates.groupBy("entity", "term", "with_entity", "with_term")
        .agg(
            F.count("*").alias("together"),
            F.count_distinct("doc.text_hash").alias("texts"),
        )
        .filter(
            (F.col("texts") >= min_texts)
            & (pmi >= max_disclosure * information_content)
        )
        .select("entity", "term")
        .checkpoint()
    )

    is_generalised = F.col("term").endswith("*")
    unsafe = (
        revealing.filter(is_generalised)
        .withColumnRenamed("term", "general")
        .withColumn("is_unsafe", F.lit(True))
    )
    can_generalise = F.col("is_unsafe").isNull() & (
        F.length("term") > GENERALISED_PREFIX_LENGTH
    )
    redaction_rules = (
        revealing.filter(~is_generalised)
        .withColumn("general", _generalise_term(F.col("term")))
        .join(unsafe, ["entity", "general"], "left")
        .select("entity", "term", can_generalise.alias("can_generalise"))
    )
    corpus_level_terms = salted_join(
        candidates, redaction_rules, ["entity", "term"], spread_by="doc"
    )
    text_level_terms = _find_revealing_terms_per_text(
        entity_docs, term_counts, n_docs, max_disclosure
    )
    return corpus_level_terms.select("doc", "term", "can_generalise").unionByName(
        text_level_terms
    )


def sanitise(
    docs: DataFrame,
    protected_names: Sequence[str] = (),
    max_disclosure: float = MAX_DISCLOSURE,
    min_texts: int = 2,
) -> DataFrame:
    """Redact each document's `text` and add the redacted `spans` (`kind`, `start`, `end`) of the original text.

    Protected entities are the matches of `find_identifiers` plus case-insensitive whole-word matches of
    `protected_names`. Each is replaced by its kind in brackets. A term is revealing if its disclosure of an entity
    reaches `max_disclosure`. If the two co-occur in at least `min_texts` distinct texts, at any distance, this applies
    to every document that mentions the entity. Each text is also scored in isolation, using the smoothed count. A
    revealing term is generalised to its prefix throughout the document if the prefix is below the threshold, and
    removed otherwise. Documents without a protected entity are unchanged.

    Null and empty texts are unchanged and have no spans, and long texts are scanned in full. All rows are returned,
    including those with null or duplicate ids. An existing `spans` column is replaced and all others are preserved.
    Empty input gives empty output.
    """
    if not 0 < max_disclosure <= 1:
        raise ValueError(f"max_disclosure must lie in (0, 1], got {max_disclosure}")
    ensure_checkpoint_dir(docs.sparkSession)
    names, may_contain_pii = None, F.coalesce(
        F.col("row.text").rlike("[0-9@]"), F.lit(False)
    )
    if nonempty_names := [name for name in protected_names if name]:
        whole_word_pattern = (
            rf"(?i)(?<![{WORD_CHARACTERS}])\L<names>(?![{WORD_CHARACTERS}])"
        )
        names, may_contain_pii = (
            regex.compile(whole_word_pattern, names=nonempty_names),
            F.col("row.text").isNotNull(),
        )
    spans_schema = "array<struct<kind: string, start: int, end: int>>"

    @F.arrow_udf(
        "array<struct<entities: array<string>, terms: string, distances: array<int>>>"
    )
    def extract_entities_and_terms(texts: pa.Array) -> pa.Array:
        schema = pa.struct(
            {
                "entities": pa.list_(pa.string()),
                "terms": pa.string(),
                "distances": pa.list_(pa.int32()),
            }
        )
        return pa.array(
            [_extract_entities_and_terms(text.as_py(), names) for text in texts],
            pa.list_(schema),
        )

    @F.arrow_udf(f"struct<text: string, spans: {spans_schema}>")
    def redact(texts: pa.Array, terms: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )
        results = [
            _sanitise_text(text.as_py(), names, dict(rules.as_py() or ()))
            for text, rules in zip(texts, terms)
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
        )

    doc_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    keyed_docs = docs.select(doc_key.alias("doc"), F.struct("*").alias("row"))
    text = F.make_valid_utf8("row.text")
    entity_docs = (
        keyed_docs.filter(may_contain_pii)
        .withColumn("row_no", F.monotonically_increasing_id())
        .select("doc", "row_no", F.inline(extract_entities_and_terms(text)))
        .withColumn(
            "entities", F.transform("entities", lambda entity: F.xxhash64(entity))
        )
        .checkpoint()
    )
    with released_shuffles(docs.sparkSession):
        revealing_terms = _find_revealing_terms(
            docs, entity_docs, max_disclosure, min_texts
        )
    terms_by_doc = (
        revealing_terms.groupBy("doc", "term")
        .agg(F.bool_and("can_generalise").alias("can_generalise"))
        .groupBy("doc")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("term", "can_generalise"))
            ).alias("terms")
        )
    )

    candidate_docs = keyed_docs.filter(may_contain_pii).join(
        terms_by_doc, "doc", "left"
    )
    redacted = candidate_docs.select("row", redact(text, "terms").alias("new"))
    unchanged = F.struct("row.text", F.array().cast(spans_schema).alias("spans"))
    results = redacted.unionByName(
        keyed_docs.filter(~may_contain_pii).select("row", unchanged.alias("new"))
    )
    updated_row = (
        F.col("row")
        .withField("text", F.col("new.text"))
        .withField("spans", F.col("new.spans"))
    )
    return results.select(updated_row.alias("row")).select("row.*")


def personal_data_report(
    spark: SparkSession,
    data_dir: str,
    max_disclosure: float = MAX_DISCLOSURE,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the identifiers in each document and list all of its redacted spans.

    `spans` is a comma-separated list of `kind:start:end`, and `base_sha256` is the digest of that list restricted to
    identifiers. If `output_dir` is set, the sanitised documents are also written to `documents.parquet` under it.
    """
    sanitised = sanitise(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        max_disclosure=max_disclosure,
    )
    if output_dir:
        sanitised.write.parquet(f"{output_dir}/documents.parquet")
        sanitised = spark.read.parquet(f"{output_dir}/documents.parquet")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return sanitised.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
