"""Tests for distributed ranking against a Python reference implementation."""

import random

from starforge.operators.ranking import top_k, with_rank
from tests.helpers import assert_same_rows, make_df, explain_plan, with_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def generate_scores() -> list[tuple[int, int]]:
    rng = random.Random(1)
    return [(row_id, rng.choice([0, rng.randrange(-50, 300)])) for row_id in range(600)]


def test_ties_share_rank_across_range_partitions(spark):
    rows = generate_scores()
    with with_settings(spark, NO_COALESCE_CONF):
        ranked_df = with_rank(
            make_df(spark, "id int, score int", rows), "score", "rank"
        )
    expected = [
        (*row, 1 + sum(other_score > row[1] for _, other_score in rows)) for row in rows
    ]
    assert_same_rows(ranked_df, expected)


def test_tie_breaker_assigns_unique_ranks(spark, no_broadcasts):
    rows = generate_scores()
    with with_settings(spark, NO_COALESCE_CONF):
        ranked_df = with_rank(
            make_df(spark, "id int, score int", rows), "score", "rank", "id"
        )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert_same_rows(
        ranked_df, [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    rows = [("a", 1, 5), ("a", 2, 7), ("a", 0, 5), (None, 3, 1)]
    top_df = top_k(
        make_df(spark, "team string, id int, score int", rows),
        "score",
        "id",
        2,
        ["team"],
    )
    assert "Partial" in explain_plan(top_df)
    assert_same_rows(top_df, [("a", 2, 7, 1), ("a", 0, 5, 2), (None, 3, 1, 1)])
