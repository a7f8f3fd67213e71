"""Regex rules for detecting secrets and generating candidates for the classifier."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARACTERS = 24

# kind -> (pattern, minimum secret length). The secret is the last group, or else the whole match.
RULES = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 18),
    "hex": (r"[0-9a-f]{16,}", 16),
}

# Any assigned value or long token is a candidate, unless it consists of plain words.
CANDIDATE_RULES = {
    "value": (r"""[:=] *["']?(?!//)([^\s"']+)""", 8),
    "token": (r"[A-Za-z0-9][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9]={0,2}", 12),
}
_DIGIT_OR_MIXED_CASE = re.compile(r"[0-9]|[a-z][A-Z]")


class SecretMatch(NamedTuple):
    """A match in one row of a batch, with the potential secret and its surrounding context."""

    row: int
    kind: str
    start: int
    end: int
    before: str
    value: str
    after: str


def find_rule_matches(texts: pa.Array) -> Iterator[SecretMatch]:
    """Yield each rule's leftmost non-overlapping matches that meet its minimum secret length."""
    for kind, (pattern, min_length) in RULES.items():
        for row, text in _prefilter_texts(texts, pattern):
            for match in _matches(text, pattern, min_length):
                yield SecretMatch(row, kind, *match.span(), *_extract_context(match))


def candidates(texts: pa.Array) -> Iterator[SecretMatch]:
    """Yield candidate secrets for the network to score."""
    for row, text in _prefilter_texts(texts, _DIGIT_OR_MIXED_CASE.pattern):
        for kind, (pattern, min_length) in CANDIDATE_RULES.items():
            for match in _matches(text, pattern, min_length):
                if _DIGIT_OR_MIXED_CASE.search(match[match.re.groups]):
                    yield SecretMatch(
                        row,
                        kind,
                        *match.span(match.re.groups),
                        *_extract_context(match)
                    )


def _prefilter_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return matching ``(row, text)`` pairs using Arrow, which filters much faster than Python."""
    row_indices = np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )
    return zip(row_indices.tolist(), texts.take(row_indices).to_pylist())


def _matches(text: str, pattern: str, min_length: int) -> Iterator[re.Match]:
    regex = re.compile(pattern, re.ASCII)
    return (
        match
        for match in regex.finditer(text)
        if len(match[regex.groups]) >= min_length
    )


def _extract_context(match: re.Match) -> tuple[str, str, str]:
    text, (start, end) = match.string, match.span(match.re.groups)
    return (
        text[max(start - CONTEXT_CHARACTERS, 0) : start],
        text[start:end],
        text[end : end + CONTEXT_CHARACTERS],
    )
