"""Small input tables for tests. All names, sequences and data quality issues are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kinmer.defaults import STANDARD_RESIDUES
from kinmer.sources.fasta import PAGE_BITS

START = datetime(2024, 3, 9, 20, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_PROTEIN_COLUMNS = {"reference_name": _TEXT, "sequence": _TEXT, "description": _TEXT}
TABLE_COLUMNS = {
    "left_proteins": _PROTEIN_COLUMNS,
    "right_proteins": _PROTEIN_COLUMNS,
    "protein_submissions": {
        "submission_id": _LONG,
        "organism_id": _LONG,
        "reference_name": _TEXT,
        "sequence": _TEXT,
        "submitted_at": _TIME,
        "received_at": _TIME,
    },
    "protein_revisions": {
        "revision_id": _LONG,
        "reference_name": _TEXT,
        "change_kind": _TEXT,
        "sequence": _TEXT,
        "issued_at": _TIME,
        "received_at": _TIME,
    },
    "fasta_lines": {"file_name": _TEXT, "line_no": _LONG, "line_text": _TEXT},
    "candidate_pairs": {
        "pair_id": _LONG,
        "left_name": _TEXT,
        "right_name": _TEXT,
        "is_homolog": pa.bool_(),
    },
    "protein_labels": {"reference_name": _TEXT, "side": _TEXT, "function_class": _TEXT},
    "organisms": {"organism_id": _LONG, "organism_name": _TEXT, "clade": _TEXT},
    "documents": {"doc_id": _LONG, "text": _TEXT, "source": _TEXT},
}

DIRTY_SEQUENCES = [
    None,
    "",
    "M",
    "MK",
    "MK",
    "*",
    " \t\r\n",
    "mkvlaagiwt*",
    "MKV LA\tAG\r\nIW**\n",
    "MKVLAAGIWT\n",
    "a😀bcd😀￿ßéwt",
    "a￿bcd😀￿ßéw>",
    "Q" * 25,
    "Q" * 26,
    "Q" * 90,
    "PGA" * 9 + "WCHMYFNDERKTS" * 2 + "X" * 22,
]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write the rows of one table as a Parquet file."""
    columns = TABLE_COLUMNS[table_name]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    for table_name, rows in tables.items():
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def random_protein(
    rng: random.Random, length: int, alphabet: str = STANDARD_RESIDUES
) -> str:
    return "".join(rng.choices(alphabet, k=length))


def mutate(rng: random.Random, sequence: str, num_mutations: int) -> str:
    residues = list(sequence)
    for position in rng.sample(range(len(residues)), num_mutations):
        residues[position] = rng.choice(STANDARD_RESIDUES)
    return "".join(residues)


def _make_related_sequences(
    rng: random.Random, ancestors: list[str], count: int
) -> list[str]:
    """Generate exact duplicates, near-duplicates, distant homologs and slightly truncated isoforms."""
    mutated = (
        mutate(rng, rng.choice(ancestors), rng.choice([0, 0, 1, 2, 5, 12]))
        for _ in range(count)
    )
    return [sequence[rng.choice([0, 0, 4]) :] for sequence in mutated]


def _make_proteins(
    rng: random.Random, prefix: str, sequences: list[str | None]
) -> list[tuple]:
    edge_case_names = ["", "shared", ' "quoted", name ', "two\nlines:x", "😀", "￿"]
    names = edge_case_names + [
        f"{prefix}{i}" for i in range(len(sequences) - len(edge_case_names))
    ]
    suffixes = [
        "",
        " isoform 2",
        " isoform X10",
        " isoform X",
        " isoform 1 isoform 2",
        " isoform 3\n",
    ]
    descriptions = [
        None,
        *(f"gene {gene}{suffix}" for gene in "abc" for suffix in suffixes),
    ]
    rows = [
        (name, sequence, rng.choice(descriptions))
        for name, sequence in zip(names, sequences)
    ]
    return rng.sample(rows, len(rows)) + rng.sample(rows, 6)


def _make_submissions(rng: random.Random, sequences: list[str | None]) -> list[tuple]:
    rows = []
    for submission_id, sequence in zip(
        rng.sample(range(-20, 900), len(sequences)), sequences
    ):
        event_time = (
            START + rng.randrange(9) * 12 * HOUR + rng.choice([0, 0, 1]) * MICROSECOND
        )
        delay = rng.choice([HOUR, -HOUR, 24 * HOUR, 24 * HOUR + MICROSECOND])
        organism_id = rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 99, None])
        name = rng.choice([None, "", "mine"])
        submitted_at = rng.choice([event_time] * 15 + [None])
        rows.append(
            (
                submission_id,
                organism_id,
                name,
                sequence,
                submitted_at,
                event_time + delay,
            )
        )
    marker = random_protein(rng, 15)
    rows += [
        (1000 + organism_id, organism_id, None, marker, START, START)
        for organism_id in (1, 2, 3, 99)
    ]
    rows.append(
        (
            2000,
            8,
            None,
            "HCHCWHWCCHWW",
            datetime(1969, 12, 31, 23, tzinfo=timezone.utc),
            START,
        )
    )
    return rng.sample(rows, len(rows)) + rng.sample(rows, 12)


def _make_revisions(
    rng: random.Random, names: list[str], sequences: list[str | None]
) -> list[tuple]:
    """Generate a skewed change log with a third of the rows on one protein and many tied timestamps."""
    names = [*rng.sample(names, 25), "new 1", "new 2", "new 3", *[names[0]] * 14]
    rows = []
    for revision_id in rng.sample(range(500), 90):
        change_kind = rng.choice(
            ["put", "put", "put", "put", "withdraw", "withdraw", "note", "PUT", None]
        )
        sequence = (
            rng.choice(sequences)
            if change_kind == "put" or revision_id % 5 == 0
            else None
        )
        rows.append(
            (
                revision_id,
                rng.choice(names),
                change_kind,
                sequence,
                START + rng.randrange(6) * HOUR,
                START,
            )
        )
    return rows + rng.sample(rows, 8)


def _make_fasta_lines(rng: random.Random) -> list[tuple]:
    sample_lines = [">a first > one\r", ">a", ">A\tb ", "> no name", ">", ">b\nc"]
    sample_lines += ["MKV", "LA*\r", "mk v", " >x", "", " \t", None]
    files = {
        "sound": [">p1 one", "MKV", "LA*", "", ">p2", "WW"],
        "headless": ["MKV", None],
        "one record": ["stray", ">long", *(random_protein(rng, 6) for _ in range(40))],
        "pooled": ["stray", " ", *rng.choices(sample_lines, k=120)],
    }
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in zip(
            sorted(rng.sample(range(-1 << PAGE_BITS, 6 << PAGE_BITS), len(lines))),
            lines,
        )
    ]
    return rng.sample(rows, len(rows)) + rng.sample(rows, 15)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all tables with nulls, duplicate rows and sequences, ties, boundary lengths and special characters."""
    rng = random.Random(7)
    ancestors = [
        random_protein(rng, length) for length in (40, 50, 55, 58, 60, 61, 80, 160, 170)
    ]
    # Each sliding window is similar only to its neighbours, so the similarity graph contains a long chain.
    base_sequence = random_protein(rng, 200)
    chain = [base_sequence[start : start + 50] for start in range(0, 150, 12)]
    boundary_cases = ["ACDEFGHIKL", "ACDEFGHIKLM", "ACDEFGHIKLMN", "ACDEFGHIKV", "ACD"]
    left = _make_proteins(
        rng,
        "L",
        [
            *_make_related_sequences(rng, ancestors, 40),
            *chain[1:],
            *boundary_cases,
            *DIRTY_SEQUENCES,
            "W" * 500,
        ],
    )
    right = _make_proteins(
        rng,
        "R",
        [
            *_make_related_sequences(rng, ancestors, 50),
            *chain[:1],
            *boundary_cases[1:],
            *DIRTY_SEQUENCES,
        ],
    )
    fragments = [
        ancestor[5:25] + suffix
        for ancestor in ancestors
        for suffix in ("", "WWCC", "WWCCH")
    ]
    left_names, right_names = ([row[0] for row in rows] for rows in (left, right))
    choices = (
        [*left_names, None, "unknown"],
        [*right_names, None, "unknown"],
        [True, False, None],
    )
    pairs = [(pair_id, *map(rng.choice, choices)) for pair_id in range(400)]
    labels = [
        (
            rng.choice([*names, "unknown"]),
            side,
            rng.choice(["motor", "motor", "signal", None]),
        )
        for side, names in (("left", left_names), ("right", right_names))
        for _ in range(90)
    ]
    texts = [
        *_make_related_sequences(rng, ancestors, 50),
        *DIRTY_SEQUENCES,
        *DIRTY_SEQUENCES,
    ]
    sources = ["web", "web", "web", "news", None]
    clades = [*"aaabb", None, "c", "c"]
    return {
        "left_proteins": left,
        "right_proteins": right,
        "protein_submissions": _make_submissions(
            rng,
            [
                *_make_related_sequences(rng, ancestors, 110),
                *fragments,
                *DIRTY_SEQUENCES,
            ],
        ),
        "protein_revisions": _make_revisions(
            rng,
            right_names,
            [*_make_related_sequences(rng, ancestors, 20), None, "", "MK"],
        ),
        "fasta_lines": _make_fasta_lines(rng),
        "candidate_pairs": pairs,
        "protein_labels": labels,
        "organisms": [
            (i + 1, f"organism {i}", clade) for i, clade in enumerate(clades)
        ],
        "documents": [
            (doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)
        ],
    }
