"""A small test corpus with edge-case rows. All texts, names, addresses and numbers are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba be bo da di du fa fo ga gu ka ki la lo ma mi na nu pa po ra ri sa su ta to".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row doc key row_no text_hash join_salt fingerprint component shingles value count terms spans new original "
    "is_toxic toxic score queue before run ids shard slot step language point payload digest host path template"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate deterministic text from nonsense words, with shorter words occurring more often."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 2, 3])))
        for _ in range(num_words)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Build documents covering nulls in every column, empty and very long texts, duplicate rows and an ID collision."""
    return [
        make_document(9000, None),
        make_document(9001, ""),
        make_document(9002, " \t\r\n"),
        make_document(9003, "solo"),
        make_document(9004, random_text(9004, 60_000)),
        make_document(9005, "x" * 50_000),
        make_document(
            9006,
            "Ünï ΣΊΣΥΦΟΣ İstanbul 😀 e\u0301 \x00 \x1c a\u00a0b\u2003c <|endoftext|> it's",
        ),
        make_document(9007, random_text(9007, 40), lang=None, source=None),
        make_document(9008, random_text(9008, 40)),
        make_document(9008, random_text(9008, 40)),
        make_document(9009, random_text(9009, 40)),
        make_document(9009, random_text(9010, 40)),
        make_document(None, random_text(9011, 40)),
        make_document(None, None, None, None),
        make_document(-5, random_text(9012, 40)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})
