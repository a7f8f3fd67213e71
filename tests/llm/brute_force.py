"""Brute-force reference implementations of the corpus operators, and shared test data."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score spans start end ids member row fingerprint count verdict _salt _ways".split()
)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with extra, conflicting column names."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string")
    return docs_df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_prose(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po ven dal or ish"
) -> str:
    """Generate synthetic text in which phrases rarely repeat."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the (kind, start, end) spans matched by the fixed secret detection rules."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 12
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    return _sort_spans_by_start(matches_by_kind)


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """Return validated PII spans, matched with simple backtracking regexes."""

    def extract_digits(match: re.Match) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        ) % 10 == 0

    emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ip_addresses = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    cards = re.finditer(r"[0-9]([ -]?[0-9])+", text)
    phones = re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
    matches_by_kind = {
        "email": list(emails),
        "ip": [m for m in ip_addresses if max(map(int, m[0].split("."))) <= 255],
        "card": [
            m
            for m in cards
            if 12 <= len(extract_digits(m)) <= 19 and is_luhn_valid(extract_digits(m))
        ],
        "phone": [m for m in phones if 9 <= len(extract_digits(m)) <= 15],
    }
    return _sort_spans_by_start(matches_by_kind)


def _sort_spans_by_start(
    matches_by_kind: dict[str, list[re.Match]],
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only. Return an empty string for None."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def shingle_set(text: str | None, size: int) -> set[tuple[str, ...]]:
    """Return word shingles of the given size. Shorter non-empty texts yield a single shingle."""
    words = re.findall(r"[^ \t-\r]+", ascii_lower(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_similar_pairs(
    shingle_sets: dict[int, set], threshold_pct: int
) -> set[tuple[int, int]]:
    """Return all (smaller ID, larger ID) pairs whose Jaccard similarity meets the threshold."""
    inverted_index, pairs = defaultdict(list), set()
    for doc_id in sorted(shingle_sets):
        overlaps = Counter(
            other_id
            for shingle in shingle_sets[doc_id]
            for other_id in inverted_index[shingle]
        )
        for other_id, overlap in overlaps.items():
            if 100 * overlap >= threshold_pct * (
                len(shingle_sets[doc_id]) + len(shingle_sets[other_id]) - overlap
            ):
                pairs.add((other_id, doc_id))
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    return pairs


def min_reachable_ids(node_ids, edges: set[tuple[int, int]]) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    labels = {node_id: node_id for node_id in node_ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)
