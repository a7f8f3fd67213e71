"""Compression-based language identification.

Each language has a Zstandard dictionary of raw sample text. A text is compressed with every
dictionary and assigned the language that gives the smallest output.
"""

import math
from collections.abc import Mapping
from functools import cached_property

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from starforge.llm.corpus import DOC_ID, TEXT
from starforge.llm.tasks import apply_text_udf
from starforge.sources.scratch import materialize

UNDETERMINED = "und"
MIN_MARGIN = 0.02

_EXCERPT_CHARACTERS = 400
# With longer chunks the compressor would match the text against itself, not the dictionary.
_CHUNK_CHARACTERS = 2000
_COMPRESSION_LEVEL = 6
# Without compressible padding, a very short text is stored raw, at the same size for all languages.
_TAIL = bytes(64)
_NON_LETTERS_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_PREDICTION_SCHEMA = (
    "struct<closest: string, score: double, margin: double, rejected: boolean>"
)


def train_dictionaries(
    labelled_docs: DataFrame, excerpts: int = 600, max_languages: int = 500
) -> dict[str, bytes]:
    """Build the dictionary content for each language from rows with ``text`` and ``lang``.

    Each dictionary contains at most ``excerpts`` distinct 400-character excerpts, with texts and
    offsets chosen by hash. Rows with a null ``lang`` or no letters are ignored, and texts are
    deduplicated. Raises ``ValueError`` if there are more than ``max_languages`` labels.
    """
    valid_docs = (
        labelled_docs.selectExpr("CAST(lang AS STRING) AS lang", f"{TEXT} AS text")
        .filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
        .selectExpr("*", "xxhash64(text) AS draw")
    )
    text_counts = materialize(
        valid_docs.groupBy("lang").agg(expr("approx_count_distinct(draw) AS texts"))
    )
    if text_counts.count() > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")

    start_sql = f"1 + pmod(xxhash64(draw), greatest(length(text) - {_EXCERPT_CHARACTERS}, 0) + 1)"
    sample = (
        valid_docs.join(broadcast(text_counts), "lang")
        .filter(f"pmod(draw, greatest(texts, 1)) < {2 * excerpts}")
        .selectExpr(
            "lang",
            "draw",
            f"substr(text, {start_sql}, {_EXCERPT_CHARACTERS}) AS excerpt",
        )
        .distinct()
        .selectExpr("*", "row_number() OVER (PARTITION BY lang ORDER BY draw) AS turn")
        .filter(f"turn <= {excerpts}")
    )
    excerpts_by_lang: dict[str, list[bytes]] = {}
    for row in sorted(sample.collect()):
        excerpts_by_lang.setdefault(row.lang, []).append(_normalize_text(row.excerpt))
    return {lang: b"".join(parts) for lang, parts in excerpts_by_lang.items()}


def predict_language(
    spark: SparkSession,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> Column:
    """Classify ``text`` into a struct of ``closest``, ``score``, ``margin`` and ``rejected``."""
    classifier = spark.sparkContext.broadcast(_Classifier(dictionaries, min_margin))
    return apply_text_udf(
        spark, lambda texts: classifier.value.judge_all(texts), _PREDICTION_SCHEMA
    )


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``language``, ``closest``, ``score``, ``margin``, ``rejected`` per row.

    ``closest`` is the language that compresses the whole text best, with ties broken by name.
    ``margin`` is the fraction of bytes saved over the next best, and ``score`` is the confidence,
    from 0 to 1. If the margin is below ``min_margin``, the prediction is rejected and ``language``
    is ``und``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if there are no
    dictionaries. Duplicate rows and null ids are classified normally. Empty input produces an empty
    result.
    """
    prediction = predict_language(docs.sparkSession, dictionaries, min_margin)
    classified = docs.select(expr(f"{DOC_ID} AS doc_id"), prediction.alias("verdict"))
    language_sql = (
        f"IF(verdict.rejected, '{UNDETERMINED}', verdict.closest) AS language"
    )
    return classified.selectExpr("doc_id", language_sql, "verdict.*")


class _Classifier:
    """Language classifier that lazily builds its compressors once per Python worker."""

    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self._dictionaries = dict(dictionaries)
        self._min_margin = min_margin

    @cached_property
    def _compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        compressors = {}
        for lang, content in self._dictionaries.items():
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
            compressors[lang] = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)
        return compressors

    def judge_all(self, texts: pa.Array) -> list[tuple]:
        return [self._judge(text) for text in texts.to_pylist()]

    def _judge(self, text: str) -> tuple[str, float, float, bool]:
        if not self._dictionaries or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0, True
        sizes = dict.fromkeys(self._dictionaries, 0)
        for start in range(0, len(text), _CHUNK_CHARACTERS):
            chunk = _normalize_text(text[start : start + _CHUNK_CHARACTERS]) + _TAIL
            for lang, compressor in self._compressors.items():
                sizes[lang] += len(compressor.compress(chunk))

        (min_size, closest), *others = sorted(
            (size, lang) for lang, size in sizes.items()
        )
        margin = 1 - min_size / others[0][0] if others else 1.0
        # Compressed sizes are noisy, so the odds double per byte saved rather than per bit.
        score = 1 / sum(math.ldexp(1, min_size - size) for size in sizes.values())
        return closest, score, margin, margin < self._min_margin


def _normalize_text(text: str) -> bytes:
    """Return lowercase, single-spaced words, since case and symbols say little about language."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_NON_LETTERS_TO_SPACE).split(), b""]
    )
