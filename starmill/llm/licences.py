"""Licence notice detection with a positional index of rare words, using only DataFrame functions.

Each notice template is indexed by the key-phrase words that are rarest in the corpus, and texts
are searched for those words only. Each hit implies a start position for its template. A start
position on which a template's postings agree is a candidate, and a candidate matches if every key
phrase is at its expected offset. Only licence word counts are shuffled.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    create_map,
    explode,
    expr,
    flatten,
    forall,
    get,
    inline,
    lit,
    lower,
    pmod,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starmill.llm.columns import evaluate_once, text_or_empty

# Words are separated by any ASCII character other than a digit or a lower-case letter.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The only non-ASCII letters whose lower-case form contains an ASCII letter.
_DOTTED_I, _KELVIN_SIGN = "\u0130", "\u212a"


@dataclass(frozen=True)
class LicenceNotice:
    """The standard ASCII wording of a notice. Braces mark the key phrases required for a match."""

    label: str
    wording: str

    def words(self) -> list[tuple[str, bool]]:
        """Return each word with a flag for whether it belongs to a key phrase."""
        words = [
            (word, bool(part_index % 2))
            for part_index, part in enumerate(re.split("[{}]", self.wording.lower()))
            for word in re.split(_SEPARATORS, part)
            if word
        ]
        if not self.wording.isascii() or not any(is_key for _, is_key in words):
            raise ValueError(
                f"A notice must be ASCII and have a key phrase: {self.wording!r}"
            )
        return words


# Notices for widely used licences, as they appear in file headers and page footers.
LICENCE_NOTICES = (
    LicenceNotice(
        "agpl-3", "under the terms of the {GNU Affero General Public License}"
    ),
    LicenceNotice("all-rights-reserved", "{All rights reserved}"),
    LicenceNotice("apache-2", "Licensed under the {Apache License, Version 2}.0"),
    LicenceNotice("apache-2", "{SPDX-License-Identifier: Apache-2}.0"),
    LicenceNotice("apache-2", "http://www.{apache.org/licenses/LICENSE-2}.0"),
    LicenceNotice(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    LicenceNotice("bsd", "{SPDX-License-Identifier: BSD}"),
    LicenceNotice(
        "bsl-1", "Distributed under the {Boost Software License}, Version 1.0"
    ),
    LicenceNotice("cc-by", "Licensed under {CC BY 4.0}"),
    LicenceNotice(
        "cc-by", "under a {Creative Commons Attribution 4.0} International License"
    ),
    LicenceNotice("cc-by-nc", "Licensed under {CC BY-NC} 4.0"),
    LicenceNotice(
        "cc-by-nc", "under a {Creative Commons Attribution-NonCommercial} 4.0"
    ),
    LicenceNotice("cc-by-nd", "Licensed under {CC BY-ND} 4.0"),
    LicenceNotice("cc-by-sa", "Licensed under {CC BY-SA} 4.0"),
    LicenceNotice("cc-by-sa", "under a {Creative Commons Attribution-ShareAlike} 4.0"),
    LicenceNotice("cc0", "{CC0 1.0} Universal Public Domain Dedication"),
    LicenceNotice("epl", "under the terms of the {Eclipse Public License}"),
    LicenceNotice(
        "gpl-2", "licensed under the {GNU General Public License, version 2}"
    ),
    LicenceNotice(
        "gpl-2",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation; either {version 2} of the License",
    ),
    LicenceNotice("gpl-2", "{SPDX-License-Identifier: GPL-2}.0"),
    LicenceNotice(
        "gpl-3", "licensed under the {GNU General Public License, version 3}"
    ),
    LicenceNotice(
        "gpl-3",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation, either {version 3} of the License",
    ),
    LicenceNotice("gpl-3", "{SPDX-License-Identifier: GPL-3}.0"),
    LicenceNotice(
        "isc",
        "{Permission to use, copy, modify, and/or distribute this software} for any purpose "
        "{with or without fee} is hereby granted",
    ),
    LicenceNotice("lgpl", "under the terms of the {GNU Lesser General Public License}"),
    LicenceNotice("mit", "Released {under the MIT License}"),
    LicenceNotice(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy",
    ),
    LicenceNotice("mit", "{SPDX-License-Identifier: MIT}"),
    LicenceNotice(
        "mpl-2", "subject to the terms of the {Mozilla Public License}, v. {2}.0"
    ),
    LicenceNotice(
        "unlicense",
        "This is {free and unencumbered software} released into the public domain",
    ),
)


def compute_idf_weights(
    docs: DataFrame, notices: Sequence[LicenceNotice] = LICENCE_NOTICES
) -> dict[str, float]:
    """Compute the inverse document frequency of every notice word across all of `docs`."""
    vocabulary = sorted({word for notice in notices for word, _ in notice.words()})
    matched_words = array_distinct(
        F.filter(_split_words(), lambda word: word.isin(vocabulary))
    )
    # The empty string is never a word, so it serves as a sentinel for counting documents.
    occurrences = docs.select(explode(array_append(matched_words, "")).alias("word"))
    doc_freqs = dict(occurrences.groupBy("word").count().collect())
    n_docs = doc_freqs.get("", 0)
    return {
        word: math.log((n_docs + 1) / (doc_freqs.get(word, 0) + 0.5))
        for word in vocabulary
    }


def scan_licences(
    docs: DataFrame,
    notices: Sequence[LicenceNotice] = LICENCE_NOTICES,
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add `n_words` and `licences`, an array of all matches in the full `text` sorted by position.

    Each match has `first_word` (the zero-based position of its first key phrase), `notice` (an
    index into `notices`), `label` and `score` (the weighted fraction of the notice's words found at
    their expected offsets). `weights` defaults to `compute_idf_weights(docs)` and affects only the
    scores, not which notices match.

    Null or empty text yields no words and no matches. Rows are processed independently, so
    duplicates are preserved and empty input gives empty output. Existing `n_words` and `licences`
    columns are replaced.
    """
    weights = weights or compute_idf_weights(docs, notices)
    templates = [
        [(word, is_key, weights[word]) for word, is_key in notice.words()]
        for notice in notices
    ]

    def scan_words(words: Column) -> Column:
        verified = transform(
            _find_candidates(words, templates),
            lambda candidate: _verify_candidate(words, candidate, notices, templates),
        )
        matches = sort_array(array_compact(verified))
        return struct(
            size(words).cast("bigint").alias("n_words"), matches.alias("licences")
        )

    passthrough_cols = [
        docs[f"`{name}`"] for name in docs.drop("n_words", "licences").columns
    ]
    return docs.select(
        *passthrough_cols, inline(array(evaluate_once(_split_words(), scan_words)))
    )


def _split_words() -> Column:
    """Split `text` into lower-case words. Non-ASCII words may be altered but keep their positions."""
    text = text_or_empty()
    for letter in (_DOTTED_I, _KELVIN_SIGN):
        text = replace(text, lit(letter), lit("\ufffd"))
    return array_remove(split(lower(text), _SEPARATORS), "")


def _find_candidates(words: Column, templates: list[list[tuple]]) -> Column:
    """Find candidates where a template's two rarest key words are both at their expected offsets.

    Each candidate is encoded as one integer, `start * len(templates) + template_index`, so that
    the arrays can be intersected by hash.
    """
    rarest_postings: dict[str, list[int]] = {}
    second_rarest_postings: dict[str, list[int]] = {}
    for template_index, template in enumerate(templates):
        key_offsets = [
            offset for offset, (_, is_key, _) in enumerate(template) if is_key
        ]
        rarest_offsets = sorted(key_offsets, key=lambda offset: -template[offset][2])[
            :2
        ]
        for postings, offset in (
            (rarest_postings, rarest_offsets[0]),
            (second_rarest_postings, rarest_offsets[-1]),
        ):
            postings.setdefault(template[offset][0], []).append(
                template_index - offset * len(templates)
            )

    def look_up_candidates(hits: Column, postings: dict[str, list[int]]) -> Column:
        postings_map = create_map(
            *(lit(part) for entry in postings.items() for part in entry)
        )

        def encode_candidates(position: Column) -> Column:
            base = position.cast("bigint") * len(templates)
            return transform(
                postings_map[words[position]], lambda posting: base + posting
            )

        return flatten(array_compact(transform(hits, encode_candidates)))

    indexed_words = sorted({*rarest_postings, *second_rarest_postings})
    positions = transform(
        words, lambda word, position: when(word.isin(indexed_words), position)
    )
    return evaluate_once(
        array_compact(positions),
        lambda hits: array_intersect(
            look_up_candidates(hits, rarest_postings),
            look_up_candidates(hits, second_rarest_postings),
        ),
    )


def _verify_candidate(
    words: Column,
    candidate: Column,
    notices: Sequence[LicenceNotice],
    templates: list[list[tuple]],
) -> Column:
    """Return the match struct for a candidate, or null if any key word is missing."""
    template_index = pmod(candidate, lit(len(templates))).cast("int")
    start = ((candidate - template_index) / len(templates)).cast("int")
    templates_sql = ", ".join(
        "array({})".format(
            ", ".join(
                f"struct('{word}' AS word, {is_key} AS is_key, {weight!r}D AS weight, {offset} AS at)"
                for offset, (word, is_key, weight) in enumerate(template)
            )
        )
        for template in templates
    )
    template = expr(f"array({templates_sql})")[template_index]

    def matches_at_offset(entry: Column) -> Column:
        return get(words, start + entry["at"]).eqNullSafe(entry["word"])

    def sum_weights(entries: Column) -> Column:
        return aggregate(entries["weight"], lit(0.0), lambda acc, weight: acc + weight)

    match = struct(
        (start + array_position(template["is_key"], True) - 1).alias("first_word"),
        template_index.alias("notice"),
        lit([notice.label for notice in notices])[template_index].alias("label"),
        (
            sum_weights(F.filter(template, matches_at_offset)) / sum_weights(template)
        ).alias("score"),
    )
    return when(
        forall(template, lambda entry: ~entry["is_key"] | matches_at_offset(entry)),
        match,
    )
