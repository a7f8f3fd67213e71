"""Detect and remove documents that contain exact or near copies of benchmark items.

Case, punctuation and whitespace are ignored. The corpus is never shuffled: the benchmark is indexed
in blocks of bounded size, and each block is broadcast for one scan of the documents.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline, size

from starforge.llm.corpus import DOC_ID, TEXT
from starforge.llm.qgrams import PassageIndex, MatchTolerance
from starforge.llm.tasks import apply_text_udf
from starforge.operators.rows import union_all
from starforge.sources.scratch import materialize

BLOCK_CHARACTERS = 4_000_000

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, start: long, end: long, edits: int, coverage: double>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return one row per document and matching item of ``benchmark (item_id, text)``.

    ``start`` and ``end`` span the matched passages, in code points with the end exclusive.
    ``edits`` is the edit distance of the closest passage, and ``coverage`` is the fraction of the
    item's passages that were found.

    Null and empty texts on either side never match. Duplicate rows are reported once per
    occurrence, and null ids are preserved. If either input is empty, so is the result.
    """
    return union_all(
        docs.select(expr(f"{DOC_ID} AS doc_id"), inline(matches))
        for matches in _match_benchmark_blocks(benchmark, tolerance, block_characters)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    for block_idx, matches in enumerate(
        _match_benchmark_blocks(benchmark, tolerance, block_characters)
    ):
        # Materialize between blocks so that a task never holds several indexes in memory at once.
        docs = (materialize(docs) if block_idx else docs).filter(size(matches) == 0)
    return docs


def _match_benchmark_blocks(
    benchmark: DataFrame, tolerance: MatchTolerance, max_chars: int
) -> Iterator[Column]:
    """Yield a column of the items matching ``text`` per benchmark block, always at least one."""
    spark = benchmark.sparkSession

    def build_match_column(item_ids: list, item_texts: list[str]) -> Column:
        index = spark.sparkContext.broadcast(
            PassageIndex(item_ids, item_texts, tolerance)
        )
        return apply_text_udf(
            spark, lambda texts: index.value.search(texts.to_pylist()), _MATCHES_SCHEMA
        )

    item_ids, item_texts, num_chars = [], [], 0
    for item_id, text in benchmark.selectExpr(
        "CAST(item_id AS BIGINT)", TEXT
    ).toLocalIterator():
        if item_texts and num_chars + len(text) > max_chars:
            yield build_match_column(item_ids, item_texts)
            item_ids, item_texts, num_chars = [], [], 0
        item_ids.append(item_id)
        item_texts.append(text)
        num_chars += len(text) + 1
    yield build_match_column(item_ids, item_texts)
