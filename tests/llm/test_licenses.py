"""Tests that license templates match exactly those texts whose required wording is intact."""

import random
import re
from itertools import product

import pytest

from starforge.llm.license_automata import Automaton
from starforge.llm.license_templates import MENTIONS
from starforge.llm.licenses import find_licenses
from tests.llm.brute_force import ascii_lower, documents, generate_prose

BSD = """Copyright 2020 Nobody. Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met: (a) Redistributions
 * of source code must retain the above copyright notice, this list of conditions and the following
 * disclaimer. (b) Redistributions in binary form must reproduce the above copyright notice, this
 * list of conditions and the following disclaimer in the documentation and/or other materials
 * provided with the distribution. {} This software is provided by the authors "as is"."""
NO_ENDORSEMENT = """(c) Neither the name of Nobody Inc. nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission."""


def test_automaton_matches_equivalent_regex():
    automaton = Automaton(
        """a b <<beginOptional>> c <<beginOptional>> a <<endOptional>> b <<endOptional>>
        <<var;words=2>> c <<var;match="a|b c">>"""
    )
    for letters in product("abc", repeat=9):
        accepted = (
            automaton.match([letter.encode() for letter in letters], 0) is not None
        )
        assert accepted == bool(re.match("ab(ca?b)?.{0,2}c(a|bc)", "".join(letters)))
    assert automaton.match(b"a b c a".split(), 0) == (4, 4 / 8)


@pytest.mark.parametrize(
    "template",
    [
        "word",
        "<<var>> a b",
        "a b <<beginOptional>> c",
        "a b <<endOptional>>",
        "a b <<other>>",
    ],
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        Automaton(template)


def test_labels_only_intact_license_text(spark):
    cases = [
        (BSD.format(""), ["bsd-2-clause"]),
        (BSD.format(NO_ENDORSEMENT), ["bsd-3-clause"]),
        (BSD.format("").replace("are permitted", "are not permitted"), []),
        ("the GNU Lesser General Public Licence, version 2.1", ["lgpl-2.1"]),
        ("Creative Commons Attribution-ShareAlike 4.0", ["cc-by-sa"]),
        (
            f"{generate_prose(0, 100_000)}\n// SPDX-License-Identifier: MPL-2.0",
            ["mpl-2"],
        ),
    ]
    actual = find_licenses(
        documents(spark, enumerate(text for text, _ in cases))
    ).collect()
    assert [[match.label for match in row.matches] for row in actual] == [
        c[1] for c in cases
    ]


def test_mentions_and_word_counts_match_brute_force(spark):
    rng = random.Random(0)
    parts = [
        "CC BY",
        "cc",
        "-nc",
        " by",
        "Under the",
        " MIT_license",
        " ",
        "é",
        "\xa0",
        "\0",
    ]
    parts += [" apache license", ", version 2", ".0"]
    rows = [(i, "".join(rng.choices(parts, k=60))) for i in range(200)]
    rows += [(200, None), (201, ""), *[(None, "cc by nc")] * 2]
    phrases = [re.findall(r"\w+", phrase.lower()) for _, phrase in MENTIONS]
    actual = find_licenses(documents(spark, rows), MENTIONS).collect()
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        offsets = [
            i for i in range(len(words)) for p in phrases if words[i : i + len(p)] == p
        ]
        assert (row.doc_id, row.n_words) == (doc_id, len(words))
        assert [match.start for match in row.matches] == offsets


def test_empty_input_returns_no_rows(spark):
    assert find_licenses(documents(spark, [])).isEmpty()
