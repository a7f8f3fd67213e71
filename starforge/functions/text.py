"""String cleaning and validation expressions."""

from collections.abc import Iterable

# The characters with Unicode's White_Space property. Spark's default trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted(value: str) -> str:
    """Escape and quote a Python string as a SQL literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def strip_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({text}, '{WHITE_SPACE}')"


def strip_to_null(text: str) -> str:
    """Trim whitespace, returning null if the result is empty."""
    return f"nullif({strip_whitespace(text)}, '')"


def has_text(text: str) -> str:
    """Check that the text is not null, empty or whitespace-only. Never evaluates to null."""
    return f"({text} IS NOT NULL AND trim(LEADING '{WHITE_SPACE}' FROM {text}) != '')"


def null_if_blank(text: str) -> str:
    """Replace blank text with null, leaving other values untrimmed."""
    return f"if({has_text(text)}, {text}, NULL)"


def null_if_contains(text: str, substrings: Iterable[str]) -> str:
    """Replace the text with null if it contains any of the substrings (case-insensitive)."""
    contains_any = " OR ".join(
        f"contains(upper({text}), {quoted(s.upper())})" for s in substrings
    )
    return f"if({contains_any}, NULL, {text})"


def remove_suffix(text: str, suffix: str) -> str:
    """Remove one trailing occurrence of the suffix, if present."""
    without_suffix = f"left({text}, length({text}) - {len(suffix)})"
    return f"if(endswith({text}, {quoted(suffix)}), {without_suffix}, {text})"


def normalize_email(text: str) -> str:
    """Trim and lowercase an email address for comparison, returning null if it is blank."""
    return f"lower({strip_to_null(text)})"
