"""All addresses, numbers and names in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from kinmer.llm import privacy
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    make_document,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)

CARD = "4111 1111 1111 1111"


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(
            d if index % 2 == 0 else 2 * d - 9 * (d > 4)
            for index, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda candidate: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
        and is_luhn_valid(extract_digits(candidate)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@@..._+- (0é٣",
                "b.c",
                "1.2.",
                "255",
                "256",
                "0001",
                "+1 555",
                "1234567",
                CARD,
            ]
        )
    )
)
def test_find_identifiers_matches_reference_patterns(fragments):
    assert privacy.find_identifiers("".join(fragments)) == reference_pii_spans(
        "".join(fragments)
    )


def test_repeated_characters_do_not_take_quadratic_time():
    for text in (
        "a" * 10**6,
        "7" * 10**6,
        "@" * 10**5 + ".",
        "+1" + " " * 10**6,
        "9" * 10**5 + ".1.1.1",
    ):
        assert privacy.find_identifiers(text) == []


def test_pii_report_handles_edge_case_rows(spark, tmp_path):
    texts = [
        f"😀 write to jo.doe+x@mail.example.org, 10.0.0.1@host.example or +1 (555) 010-9999; pay with {CARD}.",
        "10.0.0.256 and 4111 1111 1111 1112 and +1 555 are nothing",
        f"{random_text(1, 50_000)} 192.0.2.7",
    ]
    rows = [make_document(n, text) for n, text in enumerate(texts)] + [
        make_document(None, texts[0]),
        make_document(0, texts[0]),
    ]
    rows += [row for row in make_edge_case_documents() if row[0] != 9005]
    with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).write.parquet(f"{tmp_path}/documents.parquet")
    expected = Counter()
    for doc_id, text, *_ in rows:
        spans = sorted(reference_pii_spans(text or ""), key=lambda span: span[1])
        serialised_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected[
            doc_id,
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
        ] += 1
    report_df = privacy.personal_data_report(
        spark, str(tmp_path), output_dir=f"{tmp_path}/out"
    )
    assert Counter(map(tuple, report_df.collect())) == expected

    written_rows = spark.read.parquet(f"{tmp_path}/out/documents.parquet").collect()
    masked_texts = {
        texts[0]: "😀 write to [EMAIL], [EMAIL] or [PHONE]; pay with [CARD].",
        texts[2]: texts[2][:-9] + "[IP]",
    }
    assert Counter(row[:2] for row in written_rows) == Counter(
        (row[0], masked_texts.get(row[1], row[1])) for row in rows
    )
    assert all(
        written_rows[0][name] == f"my {name}"
        for name in CONFLICTING_COLUMNS
        if name != "spans"
    )


def test_terms_that_disclose_an_entity_are_generalised_or_removed(spark):
    texts = [
        "ask Zorblax of Dalomi at jo@example.org today",
        f"today mail JO@example.org for zorblax in dalomi {'and so on ' * 30}says Zorblax",
        # In a corpus this small, a single text and its duplicates are not enough evidence of disclosure.
        "ask sam@example.org about Wimbly",
        "Quux is at 192.0.2.7",
        "Quux is at 192.0.2.7",
        # The card number would match on its own, but the last IP octet extends the match so that it fails validation.
        f"from 192.0.2.1 {CARD}",
        "She has Grey Fever and takes vexotin",
        "vexotin helps with grey fever, not with grey feverishness",
        # Give ordinary words a high document frequency, as in a real corpus.
        *(
            f"ask for dale today at {random_text(n, 8)} and so on in mail with grey has about from not"
            for n in range(60)
        ),
    ]
    docs_df = spark.createDataFrame(
        [make_document(n, text) for n, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    sanitised = sorted(
        privacy.sanitise(docs_df, protected_names=["grey fever"]).collect()
    )
    assert [row.text for row in sanitised] == [
        "ask [REMOVED] of Dal* at [EMAIL] today",
        f"today mail [EMAIL] for [REMOVED] in dal* {'and so on ' * 30}says [REMOVED]",
        "ask [EMAIL] about Wimbly",
        "Quux is at [IP]",
        "Quux is at [IP]",
        "from [IP] [UNCOVERED]",
        "She has [NAME] and takes [REMOVED]",
        "[REMOVED] helps with [NAME], not with grey feverishness",
        *texts[8:],
    ]
    assert sanitised[0].spans == [
        ("removed", 4, 11),
        ("generalised", 15, 21),
        ("email", 25, 39),
    ]


def test_cooccurring_terms_are_removed_regardless_of_distance(spark):
    filler = "and so on " * 100
    expected = {
        f"Zorblax {filler}jo@example.org 192.0.2.7": f"[REMOVED] {filler}[EMAIL] [IP]",
        f"192.0.2.7 jo@example.org {filler}Zorblax": f"[IP] [EMAIL] {filler}[REMOVED]",
        "Wimbly sam@example.org": "[REMOVED] [EMAIL]",
        "sam@example.org Wimbly": "[EMAIL] [REMOVED]",
        f"Wimbly {filler}sam@example.org": f"[REMOVED] {filler}[EMAIL]",
    } | {f"and so on {n}": f"and so on {n}" for n in range(40)}
    docs_df = spark.createDataFrame(
        [make_document(n, text) for n, text in enumerate(expected)], DOCUMENT_SCHEMA
    )
    assert [row.text for row in sorted(privacy.sanitise(docs_df).collect())] == list(
        expected.values()
    )


def reference_disclosure_spans(texts: list[str]) -> list[list[tuple]]:
    """Compute each text's disclosure spans by brute force. Assumes words and emails separated by single spaces."""
    tokens_by_doc = [text.split() for text in texts]
    entities_by_doc = [
        {token for token in tokens if "@" in token} for tokens in tokens_by_doc
    ]
    terms_by_doc = [set(re.findall(r"\w+", text)) for text in texts]
    term_doc_freq = Counter(
        form
        for terms in terms_by_doc
        for form in terms | {term[:3] + "*" for term in terms}
    )
    entity_doc_freq = Counter(
        entity for entities in entities_by_doc for entity in entities
    )
    num_docs = len(texts)
    singleton_rate = sum(
        term_doc_freq[term] == 1 for terms in terms_by_doc for term in terms
    ) / sum(map(len, terms_by_doc))

    def discloses(joint_count: float, term_count: float, entity_count: int) -> bool:
        information_content = math.log(num_docs / entity_count)
        return (
            information_content + math.log(joint_count / term_count)
            >= 0.9 * information_content
        )

    def discloses_across_texts(form: str, entity: str) -> bool:
        entity_texts = (
            text for text, entities in zip(texts, entities_by_doc) if entity in entities
        )
        matching_texts = [
            text
            for text in entity_texts
            if any(form in (t, t[:3] + "*") for t in text.split() if "@" not in t)
        ]
        return len(set(matching_texts)) > 1 and discloses(
            len(matching_texts), term_doc_freq[form], entity_doc_freq[entity]
        )

    def find_spans(text: str, tokens: list[str], entities: set[str]):
        num_copies = texts.count(text)
        min_entity_freq = min(map(entity_doc_freq.get, entities))
        for match in re.finditer(r"(?<!\S)\w+(?!\S)", text):
            index_pairs = [
                (i, j)
                for i, a in enumerate(tokens)
                if a == match[0]
                for j, b in enumerate(tokens)
                if "@" in b
            ]
            distance = min(
                sum("@" not in token for token in tokens[min(pair) : max(pair) + 1])
                for pair in index_pairs
            )
            forms, pseudocount = (
                match[0],
                match[0][:3] + "*",
            ), 2 * distance * singleton_rate * num_copies
            disclosure_flags = [
                [
                    discloses(
                        num_copies, term_doc_freq[form] + pseudocount, min_entity_freq
                    )
                    for form in forms
                ]
            ]
            disclosure_flags += [
                [discloses_across_texts(form, entity) for form in forms]
                for entity in entities
            ]
            if removal_flags := [
                prefix_discloses or len(match[0]) <= 3
                for term_discloses, prefix_discloses in disclosure_flags
                if term_discloses
            ]:
                yield "removed" if any(removal_flags) else "generalised", *match.span()

    return [
        list(find_spans(*doc)) if doc[2] else []
        for doc in zip(texts, tokens_by_doc, entities_by_doc)
    ]


def test_disclosure_spans_match_reference_and_protect_singleton_entities(spark):
    rng = random.Random(4)
    common = random_text(0, 150).split()

    def make_sentence(length: int) -> list[str]:
        rare = (random_text(rng.random(), 3).replace(" ", "") for _ in range(length))
        return [word if rng.random() < 0.08 else rng.choice(common) for word in rare]

    texts = [f"{common[0]} wimbly sam@example.org {' '.join(common[:60])} quuxite"]
    for index in range(600):
        words = make_sentence(30)
        for _ in range(rng.choice([0, 0, 0, 1, 2])):
            user = rng.choice([index, rng.randrange(20)])
            words[rng.randrange(30)], words[rng.randrange(30)] = (
                f"u{user}@example.org",
                f"name{user}",
            )
        texts += [" ".join(words)] * rng.choice([1, 1, 1, 3])
    docs_df = spark.createDataFrame(
        [make_document(n, text) for n, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    sanitised = sorted(privacy.sanitise(docs_df).collect())
    assert (
        sanitised[0].text
        == f"{common[0]} [REMOVED] [EMAIL] {' '.join(common[:60])} quuxite"
    )
    disclosure_spans = [
        [tuple(span) for span in row.spans if span.kind != "email"] for row in sanitised
    ]
    assert disclosure_spans == reference_disclosure_spans(texts) and {
        span[0] for spans in disclosure_spans for span in spans
    } == {"removed", "generalised"}


def test_directory_page_avoids_entity_term_cross_join(spark, monkeypatch):
    # Each person appears on the directory page and on their own page, so every entity has a distinct document set.
    people = [(f"person{n}", f"u{n}@example.org") for n in range(60)]
    texts = [" ".join(word for column in zip(*people) for word in column)]
    texts += [f"{name} {'and so on ' * 10}{email}" for name, email in people] + [
        f"and so on {n}" for n in range(200)
    ]
    docs_df = spark.createDataFrame(
        [make_document(n, text) for n, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    original_checkpoint = type(docs_df).checkpoint
    pair_dfs = []

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        if {"entity", "term"} <= set(checkpointed_df.columns):
            pair_dfs.append(checkpointed_df)
        return checkpointed_df

    monkeypatch.setattr(type(docs_df), "checkpoint", checkpoint_spy)
    sanitised = sorted(privacy.sanitise(docs_df).collect())
    disclosure_spans = [
        [tuple(span) for span in row.spans if span.kind != "email"] for row in sanitised
    ]
    assert disclosure_spans == reference_disclosure_spans(texts) and len(
        disclosure_spans[0]
    ) == len(people)
    assert max(df.count() for df in pair_dfs) == len(people)


def test_max_disclosure_is_fraction_of_entity_information_content(spark):
    # The email is in 2 of 32 documents (4 bits). The term is in 4, so it leaves 1 bit of uncertainty and discloses 3/4.
    texts = [
        "zed jo@example.org",
        "jo@example.org zed",
        "zed",
        "zed too",
        *map(str, range(28)),
    ]
    docs_df = spark.createDataFrame(
        [make_document(n, text) for n, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    for threshold, expected in ((0.74, "[REMOVED] [EMAIL]"), (0.76, "zed [EMAIL]")):
        sanitised = sorted(
            privacy.sanitise(docs_df, max_disclosure=threshold).collect()
        )
        assert (sanitised[0].text, sanitised[2].text) == (expected, "zed")


def test_empty_input_returns_no_rows(spark):
    assert privacy.sanitise(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []
