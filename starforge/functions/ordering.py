"""Deterministic row selection within a group."""


def min_row(*columns: str) -> str:
    """Aggregate a group to its minimum row by ``columns`` (nulls last), as a struct of those columns.

    Unlike ``any_value``, the result does not depend on row order. Unlike a ``row_number`` window, it
    is partially aggregated before the shuffle, so large groups do not cause skew.
    """
    fields = ", ".join(
        f"{column} IS NULL AS no_{column}, {column}" for column in columns
    )
    return f"min(struct({fields}))"


def unpack_struct(struct: str, *field_names: str) -> list[str]:
    """Return expressions that select struct fields as top-level columns with the same names."""
    return [f"{struct}.{name} AS {name}" for name in field_names]
