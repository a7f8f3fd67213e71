"""Tests that the partition-based similarity join matches a brute-force all-pairs comparison."""

import random

import pytest

from starforge.llm.jaccard import (
    drop_near_duplicates,
    find_similar_texts,
    find_similarity_groups,
)
from starforge.llm.segments import SegmentIndex, SimilarityConfig
from tests.llm.brute_force import (
    documents,
    find_similar_pairs,
    min_reachable_ids,
    generate_prose,
    shingle_set,
)


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts of varying size, each followed by edited copies, some with a shared footer."""
    rng, texts = random.Random(seed), []
    for group, size in enumerate(
        [1, 2, 4, 6, 9, 14, 20, 28, 40, 45, 64, 90, 100, 150, 230]
    ):
        variants = [generate_prose(group, size).split()]
        for _ in range(14):
            words = list(rng.choice(variants))
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            inserted = generate_prose(rng.random(), rng.randint(0, 4))
            words[position : position + rng.randint(0, 2)] = inserted.split()
            variants.append(words)
        texts += [
            " ".join(words) + f" {generate_prose(99, 25)}" * (group % 3 == 0)
            for words in variants
        ]
    return texts


def expected_pairs(rows, similarity: SimilarityConfig) -> set[tuple[int, int]]:
    shingles_by_id = {
        doc_id: shingle_set(text, similarity.words) for doc_id, text in rows
    }
    return find_similar_pairs(shingles_by_id, similarity.percent)


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 85), SimilarityConfig(1, 50), SimilarityConfig(2, 100)],
)
@pytest.mark.parametrize("seed", range(3))
def test_index_candidates_include_all_similar_pairs(similarity, seed):
    texts = [text.encode() for text in generate_near_duplicates(seed)]
    sizes = [len(similarity.shingles(text)) for text in texts]
    candidate_pairs = set()
    for band in {band for size in sizes for band in similarity.bands(size)}:
        members = [i for i, size in enumerate(sizes) if band in similarity.bands(size)]
        index = SegmentIndex([texts[i] for i in members], band, similarity)
        for position, doc_id in enumerate(members):
            if next(similarity.bands(sizes[doc_id])) == band:
                candidate_pairs |= {
                    tuple(sorted([doc_id, members[i]]))
                    for i in index.candidates(position)
                }
    assert (
        expected_pairs(enumerate(generate_near_duplicates(seed)), similarity)
        <= candidate_pairs
    )
    assert len(candidate_pairs) < len(texts) ** 2 / 6


@pytest.mark.parametrize(
    "similarity, block",
    [(SimilarityConfig(4, 85), 200_000), (SimilarityConfig(5, 80), 600)],
)
def test_similarity_groups_match_brute_force(spark, similarity, block):
    rows = list(enumerate(generate_near_duplicates(block)))
    actual = find_similarity_groups(documents(spark, rows), similarity, block).collect()
    component_ids = min_reachable_ids(dict(rows), expected_pairs(rows, similarity))
    assert sorted(row[:3] for row in actual) == [
        (doc_id, len(shingle_set(text, similarity.words)), component_ids[doc_id])
        for doc_id, text in rows
    ]


def test_finds_all_similar_pairs_without_broadcast_joins(spark, no_broadcasts):
    rows = list(enumerate(sorted(set(generate_near_duplicates(7)))))
    similarity = SimilarityConfig(2, 70)
    docs = documents(spark, rows)
    doc_ids = dict(
        find_similarity_groups(docs, similarity)
        .select("fingerprint", "doc_id")
        .collect()
    )
    pairs = find_similar_texts(docs, similarity, block_shingles=900).collect()
    assert sorted(tuple(sorted([doc_ids[a], doc_ids[b]])) for a, b in pairs) == sorted(
        expected_pairs(rows, similarity)
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(24)]
    long_text = generate_prose(0, 120_000)
    rows = [(1, " ".join(words[:20])), (2, " ".join(words[:23]))]
    rows += [(3, " ".join(words[::-1][:20])), (4, " ".join(words[::-1]))]
    rows += [
        (5, None),
        (6, ""),
        (7, ""),
        (8, " \n"),
        (9, "Two\tWORDS"),
        (10, "two words"),
    ]
    rows += [
        (11, "É"),
        (12, "é"),
        (13, long_text),
        (14, f"{long_text} more"),
        (None, long_text),
    ]
    rows += [(15, "twice"), (15, "twice"), (None, "alone")]
    docs = documents(spark, rows)
    similarity = SimilarityConfig(4, 85)

    actual = find_similarity_groups(docs, similarity).collect()
    assert len(actual) == len(rows)
    duplicates = {
        (row.doc_id, row.component_id)
        for row in actual
        if row.doc_id != row.component_id
    }
    assert duplicates == {(2, 1), (10, 9), (14, 13), (None, 13)}

    deduplicated = drop_near_duplicates(docs, similarity)
    assert deduplicated.columns == docs.columns
    doc_ids = [row.doc_id for row in deduplicated.orderBy("doc_id").collect()]
    assert doc_ids == [None, 1, 3, 4, 5, 6, 7, 8, 9, 11, 12, 13, 15]


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_groups(documents(spark, [])).isEmpty()
