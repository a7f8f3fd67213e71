"""Detect license texts and notices by template matching."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import compress, count, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.llm.corpus import DOC_ID
from starforge.llm.license_automata import Automaton, split_words
from starforge.llm.license_templates import MENTIONS, NOTICES
from starforge.llm.tasks import as_bytes, apply_text_udf

TEMPLATES = (*MENTIONS, *NOTICES)

_SCAN_SCHEMA = """struct<n_words: long, matches: array<struct<
    template: int, label: string, start: long, end: long, completeness: double>>>"""


def find_licenses(
    docs_df: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Match (label, template) pairs, returning ``doc_id``, ``n_words`` and ``matches`` per row.

    A template matches wherever all of its required text appears; see ``license_automata`` for the
    markup. Each match has a ``template`` index, a ``label``, ``start`` and ``end`` word offsets
    (end exclusive), and ``completeness``: the fraction of the template's longest variant that is
    present. Matches may overlap and are sorted by start, then template.

    Null or empty texts have no words and no matches, and long texts are not truncated. Duplicate
    rows and rows with null IDs are scanned normally. Empty input returns an empty result.
    """
    scan_col = apply_text_udf(
        docs_df.sparkSession, _Scanner(templates).scan_all, _SCAN_SCHEMA
    )
    return docs_df.select(expr(f"{DOC_ID} AS doc_id"), scan_col.alias("scan")).select(
        "doc_id", "scan.*"
    )


class _Scanner:
    """Template scanner that runs each automaton only where one of its leading bigrams occurs."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self._by_opening = defaultdict(list)
        for template_idx, (label, template) in enumerate(templates):
            automaton = Automaton(template)
            for bigram in automaton.openings:
                self._by_opening[bigram].append((template_idx, label, automaton))

    def scan_all(self, texts: pa.Array) -> list[tuple]:
        return [self._scan(split_words(text)) for text in as_bytes(texts)]

    def _scan(self, words: list[bytes]) -> tuple[int, list[tuple]]:
        candidate_starts = compress(count(), map(self._by_opening.get, pairwise(words)))
        matches = [
            (template_idx, label, start, *match)
            for start in candidate_starts
            for template_idx, label, automaton in self._by_opening[
                words[start], words[start + 1]
            ]
            if (match := automaton.match(words, start))
        ]
        return len(words), matches
