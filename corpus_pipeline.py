"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the document schema.
Every stage processes long texts without truncation, treats a null id like any other id, and returns
empty output for empty input. Extra columns never affect the result, regardless of name or value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starforge.llm.decontamination import drop_contaminated
from starforge.llm.jaccard import drop_near_duplicates
from starforge.llm.packing import pack_documents
from starforge.llm.quality import drop_low_quality
from starforge.llm.queries import (
    QUALITY_THRESHOLD,
    quality_model,
    read_table,
    word_vocabulary,
)
from starforge.llm.secret_findings import bootstrap_findings
from starforge.llm.secrets import REDACTION_MARKER, redact_secrets, train_secret_network
from starforge.llm.segments import SimilarityConfig
from starforge.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Null text is scored as empty text, duplicate rows are kept or dropped together, and a score equal
    to the threshold passes. If no document is labelled, all are kept.
    """
    return drop_low_quality(docs, quality_model(docs, sf_dir), QUALITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Null, empty and blank texts never count as duplicates and are all kept. Other identical rows are
    deduplicated to one row, and null ids sort last.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a passage from the benchmark table in ``sf_dir``.

    Null and empty texts are kept, and null or empty benchmark items never match. Duplicate rows are
    kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for texts that contain the redaction marker.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    redacted = redact_secrets(docs, train_secret_network(bootstrap_findings(docs)))
    if "n_chars" not in docs.columns:
        return redacted
    n_chars_expr = f"IF(contains(text, '{REDACTION_MARKER}'), length(text), n_chars)"
    return redacted.withColumn("n_chars", expr(n_chars_expr))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks, with their ids, into 2048-token sequences.

    Null or empty text yields one chunk containing only the end token. Duplicate rows are packed once
    per occurrence.
    """
    return pack_documents(docs, word_vocabulary(end_id=0))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", remove_benchmark_copies),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
