"""Test the time-bucketed SCD2 operators against plain Python reference implementations."""

import random
from collections import defaultdict
from itertools import groupby

import pytest

from starforge.operators.history import (
    as_of_join,
    find_scd2_violations,
    assign_scd2_versions,
    build_scd2_history,
)
from tests.helpers import HOUR, assert_same_rows, make_df


def create_timestamped_df(spark, schema: str, rows, *timestamp_cols: str):
    """Create a DataFrame, converting the given columns from epoch seconds to timestamps."""
    df = make_df(spark, schema, rows)
    return df.selectExpr(
        *(
            f"timestamp_seconds({c}) AS {c}" if c in timestamp_cols else c
            for c in df.columns
        )
    )


def timestamps_to_seconds(df):
    return df.selectExpr(
        *(
            f"unix_seconds({name})" if dtype == "timestamp" else name
            for name, dtype in df.dtypes
        )
    )


@pytest.fixture(scope="module")
def observations() -> list[tuple]:
    """Generate observations for keys with varying event density and change rates."""
    rng = random.Random(1)
    return [
        (
            f"{hours} hours, {change_rate}",
            rng.randrange(-hours * 6, hours * 6) * HOUR // 12,
            rng.choice([None, "a", "b"]) if rng.random() < change_rate else base_value,
        )
        for hours, base_value in ((1, "a"), (6, None), (40, "a"), (4000, None))
        for change_rate in (0, 0.05, 0.3, 1)
        for _ in range(120)
    ]


def compute_expected_versions(observations) -> list[tuple]:
    values_by_key = defaultdict(lambda: defaultdict(list))
    for key, ts, value in observations:
        values_by_key[key][ts].append(value)
    versions = []
    for key, by_time in values_by_key.items():
        timeline = [
            (ts, max(filter(None, by_time[ts]), default=None)) for ts in sorted(by_time)
        ]
        starts = [next(run) for _, run in groupby(timeline, key=lambda entry: entry[1])]
        ends = [ts for ts, _ in starts[1:]] + [None]
        versions += [
            (key, value, start, end) for (start, value), end in zip(starts, ends)
        ]
    return versions


def get_version_at(versions, key, ts) -> tuple:
    for version_key, value, start, end in versions:
        if (
            version_key == key
            and ts is not None
            and start <= ts
            and (end is None or ts < end)
        ):
            return value, start, end
    return None, None, None


def test_scd2_history_matches_reference(spark, observations):
    invalid_rows = [(None, 0, "a"), ("untimed", None, "a")]
    df = create_timestamped_df(
        spark, "key string, at long, value string", observations + invalid_rows, "at"
    )
    history_df = build_scd2_history(df, "key", "at", "value")
    assert_same_rows(
        timestamps_to_seconds(history_df), compute_expected_versions(observations)
    )


def test_assigned_versions_match_scd2_history(spark, observations):
    df = create_timestamped_df(
        spark, "key string, at long, value string", observations, "at"
    )
    versions = compute_expected_versions(observations)
    expected = [
        (key, ts, value, start, end)
        for key, ts in {observation[:2] for observation in observations}
        for value, start, end in [get_version_at(versions, key, ts)]
    ]
    assert_same_rows(
        timestamps_to_seconds(assign_scd2_versions(df, "key", "at", "value")), expected
    )


def test_as_of_join_matches_reference_with_history_gaps(
    spark, no_broadcasts, observations
):
    rng = random.Random(2)
    versions = [
        version
        for version in compute_expected_versions(observations)
        if rng.random() < 0.8
    ]
    events = [
        (key, ts + rng.choice([-HOUR, -1, 0, 1, 10**6])) for key, ts, _ in observations
    ]
    events += [(None, 0), ("stranger", 0), (events[0][0], None), *events[:1] * 500]
    joined_df = as_of_join(
        create_timestamped_df(spark, "key string, at long", events, "at"),
        create_timestamped_df(
            spark,
            "key string, value string, valid_from long, valid_to long",
            versions,
            "valid_from",
            "valid_to",
        ),
        "key",
        "at",
    )
    actual_df = timestamps_to_seconds(
        joined_df.select("key", "at", "value", "valid_from", "valid_to")
    )
    assert_same_rows(
        actual_df, [(key, ts, *get_version_at(versions, key, ts)) for key, ts in events]
    )


def test_scd2_violations_match_reference(spark, observations):
    rng = random.Random(3)
    valid_rows = [
        (key, start, 10**9 if end is None else end, end is None)
        for key, _, start, end in compute_expected_versions(observations)
    ]
    corrupted_rows = [
        (
            f"damaged {key}",
            start,
            end + rng.choice([0, 0, 0, -2 * HOUR, 9 * HOUR]),
            is_current,
        )
        for key, start, end, is_current in rng.choices(valid_rows, k=len(valid_rows))
    ]
    expected = []
    for key, group in groupby(sorted(corrupted_rows), key=lambda version: version[0]):
        _, starts, ends, current_flags = zip(*group)
        offsets = [starts[n] - max(ends[:n]) for n in range(1, len(starts))]
        counts = (
            sum(current_flags),
            sum(o < 0 for o in offsets),
            sum(o > 0 for o in offsets),
        )
        if counts != (1, 0, 0):
            expected.append((key, len(starts), *counts))

    schema = "key string, since long, until long, latest boolean"
    versions_df = create_timestamped_df(
        spark, schema, valid_rows + corrupted_rows, "since", "until"
    )
    assert len(expected) > 10
    assert_same_rows(
        find_scd2_violations(versions_df, "key", "since", "until", "latest"), expected
    )
