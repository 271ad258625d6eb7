"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators flag toxic content but rarely label clean content, and unlabelled text cannot be treated as negative
because some of it is also toxic. Given the class prior (the fraction of toxic documents), their contribution to
the loss can be subtracted. This is the non-negative risk estimator of Kiryo et al. (2017).
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmer.llm.text import bounded_slices, split_words
from kinmer.workspace import ensure_checkpoint_dir

TOXICITY_THRESHOLD = 0.7
# Word prefixes of these lengths are also used as features, to match word forms not seen in training.
STEM_LENGTHS = (4, 5, 6, 7)
# Longer words are replaced by their digest to bound the term length.
MAX_WORD_BYTES = 64
# A candidate term must be at least this many times more frequent in toxic documents than in unlabelled ones,
# and the difference must pass a G-test at p = 0.001.
MIN_LIFT = 2.0
MIN_CHI_SQUARED = 10.83
# L1 penalty per unit of weight, measured in misclassified toxic examples.
SPARSITY = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over term presence. Weights are non-negative, so padding a text cannot lower its score."""

    terms: list[str]
    weights: np.ndarray
    bias: float


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _build_term_matrix(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Build a sparse binary document-term matrix, returned as row indices, term ids and the vocabulary.

    Terms are whole words and prefix stems ending in `*`. If `vocabulary` is given, terms outside it are dropped.
    """
    rows, words = split_words(texts)
    encoded = words.dictionary_encode()
    is_long = pc.greater(pc.binary_length(encoded.dictionary), MAX_WORD_BYTES)
    digests = [
        f"#{hashlib.sha256(w.encode()).hexdigest()}"
        for w in encoded.dictionary.filter(is_long).to_pylist()
    ]
    unstemmed = pc.replace_with_mask(
        encoded.dictionary, is_long, pa.array(digests, encoded.dictionary.type)
    )
    forms = [
        unstemmed,
        *(
            pc.utf8_replace_slice(encoded.dictionary, length, 2**31 - 1, "*")
            for length in STEM_LENGTHS
        ),
    ]
    vocabulary = pa.concat_arrays(forms).unique() if vocabulary is None else vocabulary
    word_lengths = pc.utf8_length(encoded.dictionary).to_numpy()
    word_ids = encoded.indices.to_numpy()
    pairs = []
    for form, length in zip(forms, (0, *STEM_LENGTHS)):
        term_ids = np.where(
            word_lengths >= length, pc.index_in(form, vocabulary).fill_null(-1), -1
        )[word_ids]
        pairs.append(rows[term_ids >= 0] << 32 | term_ids[term_ids >= 0])
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF, vocabulary


def minimise_risk(
    rows: np.ndarray,
    terms: np.ndarray,
    positive_mass: np.ndarray,
    corpus_mass: np.ndarray,
    term_count: int,
    penalty: float,
    steps: int = 400,
    learning_rate: float = 0.2,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative risk under sigmoid loss, using projected Adam.

    `rows` and `terms` are the non-zero coordinates of a sparse binary matrix. `corpus_mass` is the distribution of
    all text over the rows, and `positive_mass` is that of toxic text scaled by the class prior. The loss on clean
    text is estimated as the loss on all text minus the loss on toxic text. Overfitting drives this estimate below
    zero, which is impossible for a true loss, so in that case the update performs gradient ascent on it instead.
    """
    parameters = np.append(np.zeros(term_count), -3.0)
    mean = np.zeros_like(parameters)
    variance = np.zeros_like(parameters)
    negative_mass = corpus_mass - positive_mass
    for step in range(1, steps + 1):
        scores = _sigmoid(
            np.bincount(rows, parameters[terms], len(corpus_mass)) + parameters[-1]
        )
        score_grad = (
            negative_mass - positive_mass
            if negative_mass @ scores >= 0
            else -negative_mass
        )
        logit_grad = score_grad * scores * (1 - scores)
        gradient = np.append(
            np.bincount(terms, logit_grad[rows], term_count) + penalty, logit_grad.sum()
        )
        mean = 0.9 * mean + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        parameters -= (
            learning_rate
            * (mean / (1 - 0.9**step))
            / (np.sqrt(variance / (1 - 0.99**step)) + 1e-12)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def fit_toxicity_model(
    docs: DataFrame, confirmed: DataFrame, prior: float, sample_rows: int = 20_000
) -> ToxicityModel:
    """Fit a model using documents whose `doc_id` is in `confirmed` as positives and all others as unlabelled.

    `prior` is the overall fraction of toxic documents, confirmed or not. The model is fitted on at most
    `sample_rows` documents from each group, sampled by a hash of the id. Term counting and G-test feature selection
    run in Spark; only the selected terms' occurrences in the sample are collected to the driver.

    Null and empty texts are examples with no terms. Duplicate rows count once, null ids are unlabelled, and other
    columns are ignored. With empty input, no confirmed examples or a prior of 0, every text scores as non-toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the class prior must lie between 0 and 1, got {prior}")
    ensure_checkpoint_dir(docs.sparkSession)
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")
    labels = confirmed.select("doc_id", F.lit(True).alias("is_toxic")).distinct()
    flagged_docs = (
        docs.select("doc_id", doc_key)
        .join(labels, "doc_id", "left")
        .fillna(False, "is_toxic")
    )
    distinct_docs = flagged_docs.select("doc", "is_toxic").distinct().checkpoint()
    doc_counts = {True: 0, False: 0} | dict(
        distinct_docs.groupBy("is_toxic").count().collect()
    )
    if not doc_counts[True] or not prior:
        return ToxicityModel([], np.zeros(0), -np.inf)
    num_positive = min(doc_counts[True], sample_rows)
    num_unlabelled = max(min(doc_counts[False], sample_rows), 1)

    is_toxic = F.col("is_toxic")
    hash_order = (F.xxhash64("doc.doc_id"), "doc")
    sampled_keys = (
        distinct_docs.filter(is_toxic).orderBy(*hash_order).limit(sample_rows)
    )
    sampled_keys = sampled_keys.unionByName(
        distinct_docs.filter(~is_toxic).orderBy(*hash_order).limit(sample_rows)
    )
    sample = (
        docs.select(doc_key, F.make_valid_utf8("text").alias("text"))
        .join(F.broadcast(sampled_keys), "doc")
        .repartition(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc"
        )
        .dropDuplicates(["doc"])
        .checkpoint()
    )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(batch["text"]):
                rows, term_ids, terms = _build_term_matrix(batch["text"][chunk])
                toxic_mask = batch["is_toxic"][chunk].to_numpy(zero_copy_only=False)[
                    rows
                ]
                counts = [
                    np.bincount(term_ids[mask], minlength=len(terms))
                    for mask in (toxic_mask, ~toxic_mask)
                ]
                yield pa.record_batch(
                    [terms, *counts], names=["term", "toxic", "other"]
                ).filter(sum(counts) > 0)

    toxic, other = F.col("toxic"), F.col("other")
    pooled_rate = (toxic + other) / (num_positive + num_unlabelled)
    other_contribution = F.zeroifnull(
        other * F.log(other / num_unlabelled / pooled_rate)
    )
    g_statistic = 2 * (
        toxic * F.log(toxic / num_positive / pooled_rate) + other_contribution
    )
    candidates = (
        sample.select("is_toxic", "text")
        .mapInArrow(count_terms, "term string, toxic long, other long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .filter(
            (toxic / num_positive >= MIN_LIFT * other / num_unlabelled)
            & (g_statistic >= MIN_CHI_SQUARED)
        )
        .orderBy(g_statistic.desc(), "term")
    )
    vocabulary = pa.array([row.term for row in candidates.collect()], pa.string())

    @F.arrow_udf("array<int>")
    def extract_term_ids(texts: pa.Array) -> pa.Array:
        id_lists = []
        for chunk in bounded_slices(texts):
            rows, term_ids, _ = _build_term_matrix(texts[chunk], vocabulary)
            offsets = np.searchsorted(rows, np.arange(chunk.stop - chunk.start + 1))
            id_lists.append(
                pa.ListArray.from_arrays(
                    offsets.astype(np.int32), term_ids.astype(np.int32)
                )
            )
        return pa.concat_arrays(id_lists)

    # Aggregate documents with the same candidate terms into one example. Sort to make the sums deterministic.
    examples = (
        sample.groupBy(extract_term_ids("text").alias("numbers"))
        .agg(F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("other"))
        .orderBy("numbers")
        .toArrow()
    )
    toxic_dist = examples["toxic"].to_numpy() / num_positive
    other_dist = examples["other"].to_numpy() / num_unlabelled
    confirmed_fraction = doc_counts[True] / sum(doc_counts.values())
    prior = max(prior, confirmed_fraction)
    weights, bias = minimise_risk(
        rows=pc.list_parent_indices(examples["numbers"]).to_numpy(),
        terms=pc.list_flatten(examples["numbers"]).to_numpy(),
        positive_mass=prior * toxic_dist,
        corpus_mass=confirmed_fraction * toxic_dist
        + (1 - confirmed_fraction) * other_dist,
        term_count=len(vocabulary),
        penalty=SPARSITY * prior / num_positive,
    )
    return ToxicityModel(
        vocabulary.filter(weights > 0).to_pylist(), weights[weights > 0], bias
    )


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score the full text from 0 to 1, without truncation. Null and empty texts get the model's minimum score."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        vocabulary = pa.array(model.terms, pa.string())
        logits = np.full(len(texts), model.bias)
        for chunk in bounded_slices(texts):
            rows, term_ids, _ = _build_term_matrix(texts[chunk], vocabulary)
            logits[chunk] += np.bincount(
                rows, model.weights[term_ids], chunk.stop - chunk.start
            )
        return pa.array(_sigmoid(logits))

    return score(F.make_valid_utf8(text))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout split for evaluation. Null ids are never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_on_reviewed(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model from review labels on a random subset of the documents, excluding the holdout split.

    Documents labelled `toxic` = 1 are the confirmed positives, and their fraction of the reviewed documents is the
    class prior. Those labelled 0 are treated as unlabelled. Null labels are ignored, and 1 takes precedence over 0.
    """
    is_train = ~is_held_out(F.col("doc_id"))
    train_docs = docs.select("doc_id", "text").filter(is_train)
    reviewed = (
        labels.filter(is_train)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(train_docs.select("doc_id"), "doc_id", "left_semi")
    )
    prior = reviewed.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0]
    return fit_toxicity_model(
        train_docs, reviewed.filter(F.col("toxic") == 1), prior or 0.0
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, toxic_score: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return each document's toxicity `score` and `predicted` label: 1 if `score` >= `toxic_score`, else 0.

    `held_out` flags documents excluded from training, which can be used to measure accuracy. All rows are returned,
    including duplicates, and other columns are ignored. Empty input produces no rows.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_on_reviewed(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        toxicity_score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= toxic_score).cast("int"))
