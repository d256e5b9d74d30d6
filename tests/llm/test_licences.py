import random
import re

import pytest

from starmill.llm import queries
from starmill.llm.licences import (
    LICENCE_NOTICES,
    LicenceNotice,
    scan_licences,
    compute_idf_weights,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    ROWS_WITH_INVALID_IDS,
    documents,
)
from tests.support import get_physical_plan, rows

# Synthetic licence notices, some of them deliberately misspelt.
TEXTS = [
    "Released UNDER the\nMIT-License; also cc by nc, cc by nc.",
    "mit license",
    "under the MIT licenses",
    "under the MİT license",
    "éunder the mit license",
    "Apache License, Version 20",
    "This work is licensed under the GNU General Public License, version 3.",
    f"{LONG_TEXT} apache_license version 2",
]


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def test_indexed_scan_matches_brute_force(spark):
    rng = random.Random(1)
    corrupted = [
        " ".join(
            word if rng.random() < 0.85 else "x" for word, _ in notice.words()[offset:]
        )
        for notice in LICENCE_NOTICES
        for offset in (0, 0, 1, 2)
    ]
    texts = [
        *TEXTS[:-1],
        *corrupted,
        *(notice.wording for notice in LICENCE_NOTICES),
        " ".join(corrupted),
    ]
    docs = documents(spark, list(enumerate(texts)))
    weights = compute_idf_weights(docs)
    assert weights["the"] < weights["mit"] < weights["mozilla"]
    scanned = scan_licences(docs, weights=weights)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(scanned))
    for text, matches in rows(scanned.select("text", "licences")):
        words, expected = dict(enumerate(split_words(text))), {}
        for notice_index, template in enumerate(
            notice.words() for notice in LICENCE_NOTICES
        ):
            key_mask = [is_key for _, is_key in template]
            for start in range(-len(template), len(words)):
                match_mask = [
                    words.get(start + i) == word for i, (word, _) in enumerate(template)
                ]
                if all(
                    is_match or not is_key
                    for is_match, is_key in zip(match_mask, key_mask)
                ):
                    word_weights = [weights[word] for word, _ in template]
                    score = sum(
                        w for w, is_match in zip(word_weights, match_mask) if is_match
                    ) / sum(word_weights)
                    expected[start + key_mask.index(True), notice_index] = score
        actual = {
            (match["first_word"], match["notice"]): match["score"] for match in matches
        }
        assert actual == pytest.approx(expected)


def test_report_counts_every_base_phrase_occurrence(spark, tmp_path):
    texts = [*TEXTS, *EDGE_CASE_TEXTS]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = sorted(rows(queries.report_licences(spark, str(tmp_path))))
    for text, (_, *stats, labels, score) in zip(texts, report, strict=True):
        words = split_words(text)
        occurrences = [
            (start, label)
            for label, phrase in queries.BASE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in occurrences]
        base_labels = sorted({label for _, label in occurrences})
        span = [min(starts, default=None), max(starts, default=None)]
        assert stats == [len(words), len(occurrences), *span, ",".join(base_labels)]
        assert set(base_labels) <= set(labels.split(",")) and 0 <= score <= 1
    assert report[6][-2:] == ("gpl-3", 1.0)


@pytest.mark.parametrize("values", [ROWS_WITH_INVALID_IDS, []])
def test_scan_preserves_rows_without_matches(spark, values):
    assert rows(scan_licences(documents(spark, values)).select("licences")) == [
        ([],)
    ] * len(values)


def test_notice_requires_key_phrase():
    with pytest.raises(ValueError):
        LicenceNotice("none", "no braces here").words()
