"""All names, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import queries
from starmill.llm.crf import EdgeGroup, Field, Graph
from starmill.llm.pii import bootstrap_tagger, find_pii, redact_pii
from starmill.llm.pii_examples import generate_synthetic_examples
from starmill.llm.pii_patterns import find_pattern_spans
from tests.llm.corpus import (
    LONG_TEXT,
    ROWS_WITH_INVALID_IDS,
    documents,
    generate_words,
    read_sample_rows,
)
from tests.support import collect_multiset, rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = "a|_|@|b.c|.|0|1.2|0255.|256.|+|(| |-|4111111111111111|555 0100".split("|")


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind, candidate):
        digits = [int(c) for c in reversed(candidate) if c.isdigit()]
        luhn = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (k, m)
        for k, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(documents(spark, []))


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert list(find_pattern_spans(text.encode())) == find_reference_spans(text)


def test_long_character_runs_avoid_quadratic_time():
    assert list(find_pattern_spans(b"a" * 10**6 + b"@ . +" + b"1" * 10**6)) == []


@pytest.mark.parametrize("closing, tolerance", [([], 1e-9), ([(0, 4)], 0.03)])
def test_crf_marginals_match_brute_force(closing, tolerance):
    rng = np.random.default_rng(1)
    crf = Field(rng.normal(size=(3, 5)), rng.normal(scale=0.7, size=(2, 3, 3)))
    edges = [EdgeGroup(0, np.arange(4), np.arange(1, 5))]
    edges += [EdgeGroup(1, np.array([a]), np.array([b])) for a, b in closing]
    exact = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        pairwise_score = sum(
            crf.pairwise[p, labels[a], labels[b]].sum() for p, a, b in edges
        )
        exact[labels, range(5)] += np.exp(
            crf.unary[labels, range(5)].sum() + pairwise_score
        )
    graph = Graph(np.ones((3, 5), bool), np.arange(5)[None], np.ones((1, 5)), edges)
    np.testing.assert_allclose(
        crf.marginals(graph), exact / exact.sum(0), atol=tolerance
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "Dr. Kéller saw Rome. Then Kéller left.",
            "Dr. <NAME> saw Rome. Then <NAME> left.",
        ),
        ("Then Kéller left Rome.", None),
        (
            "mia.okafor@site.example wrote. Okafor is away.",
            "<EMAIL> wrote. <NAME> is away.",
        ),
        (
            "Phone: 030 1234567, or later 030 1234567.",
            "Phone: <PHONE>, or later <PHONE>.",
        ),
        ("Order 1234567812345678 shipped in 2019.", None),
        ("password: hunter2x9 at 10.0.0.1", "password: <SECRET> at <IP>"),
        ("+4 222 222 222 222", "<PHONE>"),
        ("Loud " * 300, None),
    ],
)
def test_labels_propagate_to_repeated_mentions_within_document(tagger, text, expected):
    batch = ["Dr. Kéller and Mr.", text, "Rome"]
    assert tagger.redacted(pa.array(batch))[1].as_py() == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("password: correcthorse", "password: <SECRET>"),
        (
            "Dr. Novak came. Later novak said so.",
            "Dr. <NAME> came. Later <NAME> said so.",
        ),
        ("Dr. 王伟 came. Then 王伟 left.", "Dr. <NAME> came. Then <NAME> left."),
        ("My name is محمد", "My name is <NAME>"),
        ("Then novak and 王伟 left.", None),
        ("Please contact us about the card game and call me later.", None),
    ],
)
def test_uncapitalised_words_are_labelled_from_context(tagger, text, expected):
    assert tagger.redacted(pa.array(["password:", text]))[1].as_py() == expected


def test_context_cue_propagates_across_long_text(tagger):
    text = f"Novak came. {LONG_TEXT} " + "so Novak said. " * 40 + "Thanks, Mrs. Novak"
    assert tagger.redacted(pa.array([text]))[0].as_py() == text.replace(
        "Novak", "<NAME>"
    )


def test_precision_and_recall_on_unseen_examples(tagger):
    rng = random.Random(9)
    examples = generate_synthetic_examples(
        [" ".join(generate_words(rng, 40)).capitalize() for _ in range(300)], 300, 9
    )
    spans = tagger.spans(pa.array([example.text for example in examples])).to_pylist()
    predicted = {
        (i, s["kind"], s["start"], s["end"])
        for i, doc_spans in enumerate(spans)
        for s in doc_spans
    }
    predicted = {
        (i, kind, offset)
        for i, kind, start, end in predicted
        for offset in range(start, end)
    }
    expected = {
        (i, *span) for i, example in enumerate(examples) for span in example.spans
    }
    expected = {
        (i, kind, offset)
        for i, kind, start, end in expected
        for offset in range(start, end)
    }
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))


def test_rows_without_pii_are_unchanged(spark, tagger):
    docs = documents(spark, ROWS_WITH_INVALID_IDS)
    assert collect_multiset(redact_pii(docs, tagger)) == collect_multiset(docs)
    assert rows(find_pii(docs, tagger).select("pii")) == [([],)] * len(
        ROWS_WITH_INVALID_IDS
    )
    assert rows(find_pii(documents(spark, []), tagger)) == []


def test_report_includes_every_pattern_span(spark, small_dir):
    texts = dict(read_sample_rows(small_dir, "documents", "doc_id", "text"))
    report = rows(queries.report_pii(spark, small_dir))
    n_docs_with_extra_spans = 0
    for doc_id, *counts, digest, spans in report:
        expected = find_reference_spans(texts[doc_id])
        expected_strings = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected_strings).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in expected_strings
        ] == expected_strings
        n_docs_with_extra_spans += spans != ",".join(expected_strings)
    assert len(report) == len(texts) and 0 < n_docs_with_extra_spans < 0.05 * len(texts)
