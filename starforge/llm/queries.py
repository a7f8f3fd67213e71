"""Corpus operators with production settings, each exposed as a function of (spark, source_dir)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starforge.llm.decontamination import find_contamination
from starforge.llm.jaccard import find_similarity_groups
from starforge.llm.language import identify_languages, train_dictionaries
from starforge.llm.license_templates import MENTIONS
from starforge.llm.licenses import find_licenses
from starforge.llm.neighbours import find_nearest_neighbours
from starforge.llm.packing import pack_documents
from starforge.llm.personal_data import SEED_KINDS, find_personal_data
from starforge.llm.quality import QualityModel, score_quality, train_quality_model
from starforge.llm.records import read_records, write_records
from starforge.llm.secret_findings import bootstrap_findings
from starforge.llm.secrets import RULE_KINDS, find_secrets, train_secret_network
from starforge.llm.segments import SimilarityConfig
from starforge.llm.tokens import Vocabulary
from starforge.sources.scratch import new_scratch_path

QUALITY_THRESHOLD = 0.3

# Holdout sets: these documents' labels are excluded from training and reserved for evaluation.
_LANGUAGE_HOLDOUT_FILTER = "crc32(CAST(doc_id AS STRING)) % 4 <=> 2"
_QUALITY_HOLDOUT_FILTER = "crc32(CAST(doc_id AS STRING)) % 5 <=> 0"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def word_vocabulary(end_id: int) -> Vocabulary:
    """Load the production tokenizer, which discards whitespace."""
    return Vocabulary.load("word_bpe_49k.json", end_id, by_word=True)


def quality_model(docs: DataFrame, source_dir: str) -> QualityModel:
    """Train a quality model on the labelled documents, excluding the 20% holdout set."""
    labels = read_table(docs.sparkSession, source_dir, "labels")
    return train_quality_model(docs, labels.filter(f"NOT ({_QUALITY_HOLDOUT_FILTER})"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find documents containing benchmark text, with the matched item, span and similarity."""
    docs = read_table(spark, source_dir, "documents")
    return find_contamination(docs, read_table(spark, source_dir, "benchmark"))


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's secret counts by rule and all spans, including model detections."""
    docs = read_table(spark, source_dir, "documents")
    network = train_secret_network(bootstrap_findings(docs))
    return _summarize_spans(find_secrets(docs, network), RULE_KINDS)


def sequence_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_table(spark, source_dir, "documents"), word_vocabulary(end_id=0)
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def personal_data_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's PII counts by seed kind and all spans, including discovered ones."""
    return _summarize_spans(
        find_personal_data(read_table(spark, source_dir, "documents")), SEED_KINDS
    )


def language_identification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% holdout set from training."""
    docs = read_table(spark, source_dir, "documents")
    dictionaries = train_dictionaries(docs.filter(f"NOT ({_LANGUAGE_HOLDOUT_FILTER})"))
    return identify_languages(docs, dictionaries).selectExpr(
        "doc_id",
        f"{_LANGUAGE_HOLDOUT_FILTER} AS held_out",
        "closest AS lang_pred",
        "score",
        "margin",
        "rejected",
    )


def token_records(
    spark: SparkSession, source_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents as binary records, then read them back and summarize each record."""
    folder = folder or new_scratch_path(spark, "records")
    write_records(
        read_table(spark, source_dir, "documents"), word_vocabulary(end_id=1), folder
    )
    records = read_records(spark, folder)
    return records.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each document's short license mentions and the labels of all matching templates."""
    license_matches = find_licenses(read_table(spark, source_dir, "documents"))
    mentions_expr = f"filter(matches, m -> m.template < {len(MENTIONS)}) AS mentions"
    return license_matches.selectExpr("*", mentions_expr).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.start) AS first_word",
        "array_max(mentions.start) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.completeness), 0D) AS score",
    )


def jaccard_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% Jaccard threshold on four-word shingles."""
    docs = read_table(spark, source_dir, "documents")
    return find_similarity_groups(docs, SimilarityConfig(words=4, percent=85)).drop(
        "fingerprint"
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    docs = read_table(spark, source_dir, "documents")
    return score_quality(docs, quality_model(docs, source_dir)).selectExpr(
        "doc_id",
        f"{_QUALITY_HOLDOUT_FILTER} AS held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}D) AS predicted",
    )


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each whose id is a multiple of 100."""
    vectors = read_table(spark, source_dir, "embeddings")
    return find_nearest_neighbours(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def _summarize_spans(detections: DataFrame, rule_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a SHA-256 digest of the rule-based spans, plus all spans as a string."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    rule_spans_expr = f"filter(spans, s -> s.kind IN {tuple(rule_kinds)})"
    return detections.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in rule_kinds
        ),
        f"sha2({format_spans_sql(rule_spans_expr)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )
