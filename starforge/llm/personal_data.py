"""Detect personal data (PII) by pattern bootstrapping, entirely in Spark SQL.

Validated emails, IP addresses, card numbers and phone numbers are the seeds. The one or two words
before or after a mention are its context patterns. Patterns and instances form a bipartite graph.
Each iteration scores patterns by how often they occur next to trusted instances, then propagates
trust to identifiers next to reliable patterns. See Agichtein and Gravano, "Snowball: Extracting
Relations from Large Plain-Text Collections".
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from starforge.llm.corpus import DOC_ID, TEXT
from starforge.operators.joins import (
    broadcast_if_small,
    join_lookup,
    join_null_safe,
    narrowed_to,
)
from starforge.sources.scratch import materialize

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, term) -> total + term % 10 + int(term >= 10))"""

# Maps each seed kind to (regex, validation predicate). Possessive quantifiers and lookbehind guards
# keep matching linear and avoid stack overflows; they do not change what matches.
SEED_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"forall(split(value, r'\.'), part -> coalesce(try_cast(part AS INT), 256) <= 255)",
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        f"IF(length({_DIGITS}) BETWEEN 12 AND 19, {_LUHN_SUM} % 10 = 0, false)",
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 9 AND 15"),
}
SEED_KINDS = tuple(SEED_RULES)
LEARNED_KIND = "learned"
REDACTION_MARKER = "[PERSONAL]"

# A candidate identifier is a token of five or more characters with a digit, an @ or an underscore.
_IDENTIFIER_HINT_CHAR = "[0-9@_]"
_TOKEN_CHAR = r"[\p{L}\p{N}._%+@/-]"
_IDENTIFIER_PATTERN = rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}*?{_IDENTIFIER_HINT_CHAR}){_TOKEN_CHAR}{{4,}}[\p{{L}}\p{{N}}]"
_CONTEXT_CHARACTERS = 64
_PATTERN_WORDS = [
    ("before", [-1]),
    ("before", [-2, -1]),
    ("after", [1]),
    ("after", [1, 2]),
]
_ROW_KEY = "doc_id, text_hash"
_KEYED_TEXT = (
    f"{DOC_ID} AS doc_id",
    f"{TEXT} AS text",
    f"xxhash64({TEXT}) AS text_hash",
)
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, confidence: double>>"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """The number of trust propagation ``passes`` and the thresholds for a reliable pattern.

    A pattern needs at least ``min_support`` distinct trusted instances, which must account for at
    least ``min_confidence`` of its occurrences in the corpus.
    """

    passes: int = 3
    min_support: int = 3
    min_confidence: float = 0.5


def find_personal_data(
    docs_df: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans (kind, start, end, confidence)`` for each row.

    Seeds are the leftmost non-overlapping matches of each kind that pass validation; they have
    confidence 1. Identifiers discovered through patterns are added as ``learned`` wherever they
    do not overlap a seed. Offsets are in code points (end exclusive). Spans are sorted by
    start, then by kind in ``SEED_KINDS`` order.

    Null or empty texts have no spans, and long texts are not truncated. Duplicate rows get the same
    spans, null IDs are preserved, and empty input returns an empty result.
    """
    texts_df = docs_df.selectExpr(*_KEYED_TEXT)
    spans_df = broadcast_if_small(_find_spans(texts_df, config))
    joined_df = join_null_safe(texts_df, spans_df, ["doc_id", "text_hash"], "left")
    spans_expr = (
        "transform(found, span -> struct(span.kind, span.start, span.end, span.trust))"
    )
    return joined_df.selectExpr(
        "doc_id", f"coalesce(CAST({spans_expr} AS {_SPANS_SCHEMA}), array()) AS spans"
    )


def redact_personal_data(
    docs_df: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a marker, keeping all rows and columns.

    Overlapping spans share one marker. Texts without spans, including nulls, are unchanged.
    """
    spans_df = materialize(_find_spans(docs_df.selectExpr(*_KEYED_TEXT), config))
    keyed_df = docs_df.select(*map(expr, _KEYED_TEXT), struct("*").alias("row"))
    keyed_df = join_lookup(keyed_df, spans_df, ["doc_id", "text_hash"], null_safe=True)

    # With starts and ends sorted separately, a gap between spans exists wherever end <= next start.
    # UTF-32 allows slicing by byte offset; prepend a byte order mark because the decoder strips one.
    gap_expr = "decode(X'0000FEFF' || substr(wide, int(4 * low + 1), int(4 * (high - low))), 'UTF-32')"
    gaps_expr = f"""transform(array(encode(text, 'UTF-32')), wide -> zip_with(
        array_prepend(sort_array(found.end), 0L), array_append(found.start, bigint(length(text))),
        (low, high) -> IF(low <= high, {gap_expr}, NULL)))[0]"""
    redacted_text = expr(
        f"IF(found IS NULL, row.text, array_join({gaps_expr}, '{REDACTION_MARKER}'))"
    )
    return keyed_df.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _find_spans(texts_df: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Collect trusted mentions into a sorted ``found`` array per ``doc_id`` and ``text_hash``."""
    mentions_df = materialize(_extract_mentions(texts_df))
    trust_df = _propagate_trust(mentions_df, texts_df, config)

    kind_literals = ", ".join(f"'{kind}'" for kind in (*SEED_KINDS, LEARNED_KIND))
    sortable_span = (
        f"struct(start, array_position(array({kind_literals}), kind), kind, end, trust)"
    )
    return (
        join_lookup(mentions_df.drop("patterns"), trust_df, ["instance"], "inner")
        .groupBy("doc_id", "text_hash")
        .agg(expr(f"sort_array(collect_list({sortable_span})) AS found"))
    )


def _extract_mentions(texts_df: DataFrame) -> DataFrame:
    """Extract seeds and candidate identifiers with their offsets, ``instance`` and ``patterns``.

    Spark does not return match offsets, so they come from a running sum of match and gap lengths.
    """
    regex_by_kind = {kind: regex for kind, (regex, _) in SEED_RULES.items()} | {
        LEARNED_KIND: _IDENTIFIER_PATTERN
    }
    match_structs = ", ".join(
        f"""struct('{kind}' AS kind, regexp_extract_all(text, r'{regex}', 0) AS matches,
            split(text, r'{regex}') AS gaps)""" for kind, regex in regex_by_kind.items()
    )
    explode_matches_expr = f"""inline(transform(matches, (value, place) -> struct(
        place AS place, value AS value, length(gaps[place]) + length(value) AS advance,
        right(gaps[place], {_CONTEXT_CHARACTERS}) AS before, left(gaps[place + 1], {_CONTEXT_CHARACTERS}) AS after)))"""
    validation_cases = " ".join(
        f"WHEN '{kind}' THEN {predicate}" for kind, (_, predicate) in SEED_RULES.items()
    )
    has_no_seed_overlap = f"""
        max(IF(is_seed, end, 0)) OVER (PARTITION BY {_ROW_KEY} ORDER BY start) <= start AND coalesce(
        min(IF(is_seed, start, NULL)) OVER (PARTITION BY {_ROW_KEY} ORDER BY start DESC), end) >= end"""
    # A pattern is a side plus the hash of its context words. Skip it if there are too few words.
    pattern_structs = ", ".join(
        f"IF(size({side}) >= {len(positions)}, struct('{side}' AS side, "
        f"xxhash64({', '.join(f'try_element_at({side}, {pos})' for pos in positions)}) AS cue), NULL)"
        for side, positions in _PATTERN_WORDS
    )
    return (
        texts_df.filter(f"text RLIKE '{_IDENTIFIER_HINT_CHAR}'")
        .selectExpr("doc_id", "text_hash", f"inline(array({match_structs}))")
        .selectExpr("doc_id", "text_hash", "kind", explode_matches_expr)
        .distinct()
        .repartition("doc_id", "text_hash")
        .selectExpr(
            "*",
            f"sum(advance) OVER (PARTITION BY {_ROW_KEY}, kind ORDER BY place) AS end",
        )
        .filter(f"CASE kind {validation_cases} ELSE true END")
        .selectExpr(
            "*", "end - length(value) AS start", f"kind != '{LEARNED_KIND}' AS is_seed"
        )
        .selectExpr("*", f"{has_no_seed_overlap} AS is_clear")
        .filter("is_seed OR is_clear")
        .withColumns({side: expr(_words(side)) for side in ("before", "after")})
        .selectExpr(
            *("doc_id", "text_hash", "kind", "start", "end", "is_seed"),
            "xxhash64(value) AS instance",
            f"array_compact(array({pattern_structs})) AS patterns",
        )
    )


def _propagate_trust(
    mentions_df: DataFrame, texts_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the ``trust`` score of each seed or discovered ``instance``."""
    seeds_df = materialize(
        mentions_df.filter("is_seed").selectExpr("instance", "1D AS trust").distinct()
    )
    edges_df = _build_pattern_graph(mentions_df, texts_df, config)
    trust_df = seeds_df
    for _ in range(0 if edges_df.isEmpty() else config.passes):
        reliable_patterns_df = materialize(
            join_lookup(edges_df, trust_df, ["instance"], "inner")
            .groupBy("side", "cue")
            .agg(
                expr("count(*) AS support"),
                expr("round(sum(trust * share), 9) AS confidence"),
            )
            .filter(f"support >= {config.min_support}")
            .filter(f"confidence >= {config.min_confidence}")
        )
        # Patterns on the same side overlap, so only the two sides count as independent evidence.
        error_probs = (
            f"(1 - max(IF(side = '{side}', confidence, 0)))"
            for side in ("before", "after")
        )
        discovered_df = (
            join_lookup(edges_df, reliable_patterns_df, ["side", "cue"], "inner")
            .groupBy("instance")
            .agg(expr(f"1 - {' * '.join(error_probs)} AS trust"))
        )
        combined_df = seeds_df.unionByName(discovered_df)
        trust_df = materialize(
            combined_df.groupBy("instance").agg(expr("max(trust) AS trust"))
        )
    return trust_df


def _build_pattern_graph(
    mentions_df: DataFrame, texts_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Build ``(side, cue, instance, share)`` edges, weighted by share of the pattern's occurrences.

    Patterns are pruned if they could not be reliable even with all of their instances trusted.
    """
    edges_df = materialize(
        mentions_df.selectExpr("instance", "inline(patterns)")
        .groupBy("side", "cue", "instance")
        .agg(expr("count(*) AS mentions"))
    )
    supported_patterns_df = materialize(
        edges_df.groupBy("side", "cue")
        .agg(expr("count(*) AS instances"), expr("sum(mentions) AS filled"))
        .filter(f"instances >= {config.min_support}")
    )
    all_cues_df = (
        texts_df.selectExpr(f"explode(array({_words('text')})) AS words")
        .selectExpr(
            "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, next)"
        )
        .selectExpr(
            "stack(2, xxhash64(word), xxhash64(word, coalesce(next, ''))) AS cue"
        )
    )
    filtered_cues_df = narrowed_to(all_cues_df, supported_patterns_df, "cue")
    cue_counts_df = filtered_cues_df.groupBy("cue").agg(expr("count(*) AS places"))
    # Add one to the occurrence count as smoothing, so rare patterns do not get full confidence.
    candidate_patterns_df = (
        supported_patterns_df.join(cue_counts_df, "cue", "left")
        .selectExpr("side", "cue", "filled", "greatest(places, filled) + 1 AS places")
        .filter(f"filled / places >= {config.min_confidence}")
    )
    weighted_edges_df = join_lookup(
        edges_df, materialize(candidate_patterns_df), ["side", "cue"], "inner"
    )
    return materialize(
        weighted_edges_df.selectExpr(
            "side", "cue", "instance", "mentions / places AS share"
        )
    )


def _words(text_expr: str) -> str:
    return rf"regexp_extract_all(lower({text_expr}), r'\p{{L}}+', 0)"
