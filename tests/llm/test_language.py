"""Tests for language identification on unseen texts and rejection of low-confidence results."""

import pytest

from starforge.llm.language import identify_languages, train_dictionaries
from tests.llm.brute_force import documents, generate_prose

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po",
    "bb": "sch ung ber ein ach lich ü ge",
    "cc": "на ко ли ст ро ве",
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (generate_prose(i, 90, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(60)
    ]
    rows += [(None, "aa"), ("123", "dd"), ("unlabelled", None), *rows[:1] * 200]
    return train_dictionaries(spark.createDataFrame(rows, LABELLED_SCHEMA), excerpts=40)


def test_dictionaries_are_size_bounded_and_deduplicated(dictionaries):
    assert list(dictionaries) == list(SYLLABLES)
    assert 39 * 400 < len(dictionaries["aa"]) <= 40 * 402
    assert (
        dictionaries["aa"].count(
            generate_prose(0, 90, SYLLABLES["aa"])[200:300].encode()
        )
        <= 1
    )


def test_identifies_language_of_unseen_texts_of_any_length(spark, dictionaries):
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (8, 30, 300, 40_000)]
    rows = [
        (i, generate_prose(900 + i, n, SYLLABLES[lang]).upper())
        for i, (lang, n) in enumerate(cases)
    ]
    actual = identify_languages(documents(spark, rows), dictionaries).collect()
    assert [row.language for row in actual] == [lang for lang, _ in cases]
    assert all(0.9 < row.score <= 1 for row in actual)


def test_scores_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    mixed_text = f"{generate_prose(900, 500, SYLLABLES['aa'])} {generate_prose(901, 3000, SYLLABLES['bb'])}"
    rows = [
        (1, mixed_text),
        (2, "漢字"),
        (3, None),
        (4, ""),
        (None, "12 ?"),
        (None, "12 ?"),
    ]
    actual = identify_languages(documents(spark, rows), dictionaries).collect()
    assert [(row.language, row.closest, row.rejected) for row in actual] == [
        ("bb", "bb", False),
        ("und", "aa", True),
        *[("und", "und", True)] * 4,
    ]


def test_handles_empty_tables_and_rejects_too_many_labels(spark):
    empty_dictionaries = train_dictionaries(spark.createDataFrame([], LABELLED_SCHEMA))
    assert identify_languages(documents(spark, []), empty_dictionaries).isEmpty()
    assert (
        identify_languages(documents(spark, [(1, "text")]), empty_dictionaries)
        .first()
        .language
        == "und"
    )
    with pytest.raises(ValueError):
        train_dictionaries(
            spark.createDataFrame([("a", "x"), ("b", "y")], LABELLED_SCHEMA), 1, 1
        )
