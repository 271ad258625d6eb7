"""Five-stage pipeline that turns crawled documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///training

Each stage reads the full output of the previous one. All but the last preserve their input columns, including
any extra ones, and empty input produces empty output. Texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmer.llm.decontamination import drop_contaminated
from kinmer.llm.duplicates import drop_simhash_duplicates
from kinmer.llm.layout import assemble_sequences, pack_by_mixture
from kinmer.llm.privacy import sanitise
from kinmer.llm.toxicity import TOXICITY_THRESHOLD, fit_on_reviewed, toxicity_score
from kinmer.workspace import is_write_complete, new_run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on reviewer labels and drop documents that score at or above the threshold.

    Null and empty texts are kept. Duplicate rows get the same classification.
    """
    model = fit_on_reviewed(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(toxicity_score(F.col("text"), model) < TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the row with the smallest id in each near-duplicate group.

    Texts without words, including nulls, form a single group. Exact duplicate rows are reduced to one.
    """
    return drop_simhash_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles, or all of a shorter item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return drop_contaminated(docs, benchmark, shingle_words=5, min_containment=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it. All rows are kept, and `n_chars` is recomputed for modified texts.

    Null and empty texts are unchanged, duplicate rows are masked identically, and overlapping spans are merged.
    """
    sanitised = sanitise(docs.select("doc_id", "text", F.struct("*").alias("original")))
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.size("spans") > 0, n_chars).otherwise(F.col("original.n_chars")),
        )
    return sanitised.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per chunk with its token `ids` and their checksum.

    Null or empty text yields only the end token, long texts span multiple sequences, and duplicates are each packed.
    """
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_by_mixture(docs).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Each stage's output is written to a subdirectory of `output_dir` and read back. A rerun with the same
    `output_dir` resumes after the last completed stage.
    """
    output_dir = output_dir or new_run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        if not is_write_complete(spark, f"{output_dir}/{name}"):
            stage(spark, docs, sf_dir).write.parquet(
                f"{output_dir}/{name}", mode="overwrite"
            )
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output_dir",
        help="folder for the result of each stage, and for the padded sequences",
    )
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    packed = run(session, arguments.data_dir, arguments.output_dir)
    if not is_write_complete(
        session, sequences_dir := f"{arguments.output_dir}/sequences"
    ):
        assemble_sequences(packed).write.parquet(
            sequences_dir, mode="overwrite", compression="zstd"
        )
