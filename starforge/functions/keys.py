"""Surrogate keys."""

UNKNOWN_KEY = -1

_INT63_MASK = 2**63 - 1


def surrogate_key(*key_columns: str) -> str:
    """Hash the natural key into a deterministic surrogate key, or null if any key column is null.

    Hashing needs no sequence or lookup, so a dimension member gets the same key in every job and run.
    The key is non-negative, so it cannot collide with ``UNKNOWN_KEY``. Hash collisions are possible
    with billions of members, so loads match rows on natural keys and the uniqueness assertions
    report any collision.
    """
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    return (
        f"if({all_not_null}, xxhash64({', '.join(key_columns)}) & {_INT63_MASK}, NULL)"
    )


def key_or_unknown(key: str) -> str:
    """Replace a null key with the unknown member's key."""
    return f"coalesce({key}, {UNKNOWN_KEY})"
