"""Tests that benchmark contamination detection exactly matches brute-force alignment."""

import random

import pytest

from starforge.llm import qgrams
from starforge.llm.decontamination import drop_contaminated, find_contamination
from starforge.llm.qgrams import PassageIndex, MatchTolerance
from tests.llm.brute_force import documents, generate_prose, substring_distance

BENCHMARK_ITEM = "Which river runs through the old town, and in what year did its second bridge fall?"


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Corrupt the text with random character deletions, substitutions and insertions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("at_once", [40, 1_000_000])
@pytest.mark.parametrize(
    "tolerance",
    [MatchTolerance(), MatchTolerance(20, 3, 7, 4), MatchTolerance(12, 0, 5, 5)],
)
def test_qgram_search_matches_brute_force(monkeypatch, tolerance, at_once):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", at_once)
    monkeypatch.setattr(qgrams, "_CHARACTERS_AT_ONCE", at_once // 8)
    rng = random.Random(tolerance.passage)

    def generate_text(length: int) -> str:
        return "".join(rng.choices("abcde", k=length))

    items = [generate_text(length) for length in (5, 17, 40, tolerance.passage, 75)]
    texts = [
        generate_text(rng.choice([0, 9]))
        + apply_random_edits(rng, item, num_edits)
        + generate_text(rng.choice([0, 9]))
        for item in items[1:]
        for num_edits in range(0, 11)
    ]
    expected = {}
    for item_id, item in enumerate(items):
        width = min(len(item), tolerance.passage)
        starts = {*range(0, len(item) - width, tolerance.stride), len(item) - width}
        for text_idx, text in enumerate(texts):
            min_distance = min(
                substring_distance(item[start : start + width], text)
                for start in starts
            )
            if min_distance <= tolerance.budget(width):
                expected[text_idx, item_id] = min_distance

    results = PassageIndex(range(len(items)), items, tolerance).search(texts)
    assert {
        (text_idx, m[0]): m[3]
        for text_idx, matches in enumerate(results)
        for m in matches
    } == expected
    assert 0 < len({text_idx for text_idx, _ in expected}) < len(texts)


def test_match_offsets_refer_to_original_text_for_edge_case_rows(spark):
    filler = generate_prose(1, 200_000)
    uppercase_variant = BENCHMARK_ITEM.upper().replace(" ", " \n").rstrip("?")
    rows = [
        (1, f"😀 é!! {BENCHMARK_ITEM}"),
        (2, f"{filler} {uppercase_variant} {filler}"),
        (3, BENCHMARK_ITEM.replace("river", "rivers").replace("year", "yaer")),
        (4, BENCHMARK_ITEM[:40] + generate_prose(2, 30)),
        (5, None),
        (6, ""),
        (None, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
    ]
    benchmark_df = benchmark(
        spark, [(7, BENCHMARK_ITEM), (8, None), (9, ""), (10, "ka lo")]
    )
    matches = (
        find_contamination(documents(spark, rows), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in matches] == [None, None, 1, 2, 3]
    assert tuple(matches[2]) == (1, 7, 6, 5 + len(BENCHMARK_ITEM), 0, 1.0)
    assert rows[1][1][matches[3].start : matches[3].end] == uppercase_variant
    assert matches[4].edits == 2

    clean_df = drop_contaminated(documents(spark, rows), benchmark_df)
    assert clean_df.columns == documents(spark, rows).columns
    assert sorted(clean_df.select("doc_id", "text").collect()) == rows[3:6]


def test_results_are_independent_of_benchmark_block_size(spark):
    benchmark_df = benchmark(spark, [(i, generate_prose(i, 20)) for i in range(5)])
    docs_df = documents(
        spark,
        [(i, f"{generate_prose(99, 9)} {generate_prose(i, 20)}") for i in range(3, 8)],
    )
    assert sorted(
        find_contamination(docs_df, benchmark_df, block_characters=300).collect()
    ) == sorted(find_contamination(docs_df, benchmark_df).collect())
    clean_df = drop_contaminated(docs_df, benchmark_df, block_characters=300)
    assert sorted(row.doc_id for row in clean_df.collect()) == [5, 6, 7]


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    assert find_contamination(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    ).isEmpty()


def test_rejects_tolerance_too_loose_for_qgram_lemma():
    with pytest.raises(ValueError):
        MatchTolerance(passage=64, edits=8)
