"""An exact self-join of a corpus on the Jaccard similarity of word shingles.

See ``segments`` for the candidate filter. Spark applies it in four steps, none of which enumerates
all pairs in a group. Identical texts are deduplicated by fingerprint; a *member* is one distinct
text in one band.

1. Count the members containing each segment. A member with more unique segments than its maximum
   distance cannot match, which prunes most of the corpus without shuffling any text.
2. The remaining members probe their rarest segments and take the most central member found as their
   leader. This groups near duplicates into a small number of cohorts.
3. Split the members that may match a cohort into bounded-size blocks. A pair of blocks is a tile.
4. One task per tile indexes segments and one-deletion variants, allocates probes by cost, and
   verifies the candidates exactly.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct
from xxhash import xxh3_64_intdigest

from starforge.llm.corpus import DOC_ID, TEXT
from starforge.llm.segments import ExactSets, SegmentIndex, SimilarityConfig
from starforge.llm.tasks import arrow_schema, as_bytes, map_texts
from starforge.operators.components import connected_components
from starforge.operators.joins import join_lookup, join_salted
from starforge.sources.scratch import materialize

BLOCK_SHINGLES = 200_000

# Per-set overhead added to the shingle count, so that the number of sets per block is also bounded.
_SET_WEIGHT = 100
_FINGERPRINT = f"left(sha2({TEXT}, 256), 32) AS fingerprint"
_MEMBERSHIP_SCHEMA = """doc_id long, fingerprint string, n_shingles long,
    members array<struct<member: long, band: long, distance: long, spare: long>>"""
_EDGES_SCHEMA = "a string, b string"


def find_similarity_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``fingerprint`` for each input row.

    ``component_id`` is the minimum id in the row's connected component, including its own. Null,
    empty and blank texts have no shingles and never match; long texts are not truncated. The
    similarity threshold is inclusive. Duplicate rows get the same result. Rows with a null id match
    normally but never supply the component id. Empty input produces an empty result.
    """
    components = _label_components(docs, similarity, block_shingles)
    component_ids = components.filter("component IS NOT NULL").groupBy("component")
    component_ids = materialize(component_ids.agg(expr("min(doc_id) AS name")))
    return join_lookup(components, component_ids, ["component"]).selectExpr(
        "doc_id", "n_shingles", "coalesce(name, doc_id) AS component_id", "fingerprint"
    )


def find_similar_texts(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return every similar pair of distinct texts as fingerprints ``a < b``.

    Use ``find_similarity_groups`` to map fingerprints back to documents.
    """
    texts = _fingerprint_texts(docs)
    candidates = _find_candidates(
        texts, _build_memberships(texts, similarity), similarity
    )
    assignments = _assign_leaders(candidates, similarity).selectExpr(
        "*", "false AS settled"
    )
    return _join_tiles(
        candidates, assignments, similarity, block_shingles, spanning=False
    ).distinct()


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the lowest-id row of each ``find_similarity_groups`` group, preserving all columns.

    Texts without shingles are all kept. Duplicate rows are reduced to one; null ids sort last.
    """
    keys = ["doc_id", "fingerprint"]
    grouped = _label_components(docs, similarity, block_shingles).filter(
        "component IS NOT NULL"
    )
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, fingerprint)"
    canonical = materialize(
        grouped.groupBy("component").agg(expr(f"min({sort_key}) AS first"))
    )
    duplicates = materialize(
        join_lookup(grouped, canonical, ["component"])
        .groupBy(*keys, expr(f"{sort_key} <=> first AS stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    keyed_docs = docs.select(
        expr(f"{DOC_ID} AS doc_id"), expr(_FINGERPRINT), struct("*").alias("row")
    )
    join_docs = partial(
        join_lookup, keyed_docs, keys=keys, null_safe=True, keys_like=grouped
    )
    deduped = join_docs(duplicates, how="left_anti")
    repeated_keys = duplicates.filter("stays")
    if not repeated_keys.isEmpty():
        deduped = deduped.unionByName(
            join_docs(repeated_keys, how="left_semi").dropDuplicates(keys)
        )
    return deduped.select("row.*")


def _label_components(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Label each row with its connected ``component``, or null if it matches no other row."""
    texts = _fingerprint_texts(docs)
    memberships = _build_memberships(texts, similarity)
    candidates = _find_candidates(texts, memberships, similarity)
    assignments = _assign_leaders(candidates, similarity)
    leader_edges = _link_to_leaders(candidates, assignments, similarity, block_shingles)
    assignments = join_lookup(
        assignments, leader_edges.select("member", "a"), ["member"]
    ).selectExpr("* EXCEPT (a)", "a IS NOT NULL AS settled")
    tile_edges = _join_tiles(
        candidates, assignments, similarity, block_shingles, spanning=True
    )
    duplicates = (
        memberships.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .count()
        .filter("count > 1")
    )
    labels = connected_components(
        tile_edges.unionByName(leader_edges.select("a", "b")).unionByName(
            duplicates.selectExpr("fingerprint AS a", "fingerprint AS b")
        )
    )
    labels = materialize(labels.selectExpr("node AS fingerprint", "component"))
    return materialize(
        join_lookup(memberships.drop("members"), labels, ["fingerprint"])
    )


def _fingerprint_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(f"{DOC_ID} AS doc_id", _FINGERPRINT, f"{TEXT} AS text")


def _build_memberships(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the shingle count and band memberships of each row.

    ``distance`` is the maximum number of shingles by which a member can differ from a match.
    ``spare`` is the number of segments it need not probe: all of them outside its primary band.
    """

    def build_members(fingerprint: str, size: int) -> list[tuple]:
        members = []
        for band in similarity.bands(size):
            num_probes = 0 if members else similarity.distance(size, size) + 1
            distance = similarity.distance(size, band)
            num_unprobed = similarity.segments(band) - num_probes
            members.append(
                (_hash_member_id(fingerprint, band), band, distance, num_unprobed)
            )
        return members

    def build_batch_memberships(batch: pa.RecordBatch) -> list:
        sizes = [len(similarity.hashes(text)) for text in as_bytes(batch["text"])]
        members = list(map(build_members, batch["fingerprint"].to_pylist(), sizes))
        return [batch["doc_id"], batch["fingerprint"], sizes, members]

    return materialize(map_texts(texts, build_batch_memberships, _MEMBERSHIP_SCHEMA))


def _hash_member_id(fingerprint: str, band: int) -> int:
    return xxh3_64_intdigest(fingerprint.encode(), band) - (1 << 63)


def _build_postings(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(signature, member)`` per segment, limited to the row's ``band`` if it has one."""

    def build_batch_postings(batch: pa.RecordBatch) -> list:
        members, signatures = [], [np.empty(0, np.uint64)]
        for row, text in zip(
            batch.drop_columns("text").to_pylist(), as_bytes(batch["text"])
        ):
            hashes = similarity.hashes(text)
            for band in (
                [row["band"]] if "band" in row else similarity.bands(len(hashes))
            ):
                members.append(_hash_member_id(row["fingerprint"], band))
                signatures.append(similarity.signatures(hashes, band))
        member_ids = np.repeat(
            np.array(members, np.int64), [len(sigs) for sigs in signatures[1:]]
        )
        return [np.concatenate(signatures).view(np.int64), member_ids]

    return map_texts(texts, build_batch_postings, "signature long, member long")


def _find_candidates(
    texts: DataFrame, memberships: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members that share enough segments to possibly match, along with their texts."""
    unique_segments = (
        _build_postings(texts.select("fingerprint", "text"), similarity)
        .groupBy("signature")
        .agg(expr("min(member) AS member"), expr("max(member) AS last"))
        .filter("member = last")
        .selectExpr("member", "1L AS own")
    )
    members = memberships.selectExpr(
        "fingerprint", "n_shingles", "inline(members)"
    ).distinct()
    candidates = materialize(
        members.join(
            unique_segments.groupBy("member").agg(expr("sum(own) AS own")),
            "member",
            "left",
        )
        .filter("coalesce(own, 0) <= distance")
        .drop("own", "distance")
    )
    bands = candidates.groupBy("fingerprint").agg(
        expr("collect_list(struct(member, band, spare, n_shingles)) AS members")
    )
    candidate_texts = join_lookup(
        texts, materialize(bands), ["fingerprint"], "inner", keys_like=memberships
    )
    deduped = candidate_texts.select("fingerprint", "text", "members").distinct()
    return materialize(deduped.selectExpr("inline(members)", "fingerprint", "text"))


def _assign_leaders(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``leader``, ``weight`` and shared ``segments`` of each ``member`` that may match.

    Only segments probed by at least one member are included. The most central member is the one
    whose rarest segments have the highest frequency, such as the original of many edited copies.
    """
    postings = materialize(
        _build_postings(candidates.select("fingerprint", "band", "text"), similarity)
    )
    shared = (
        postings.groupBy("signature")
        .agg(expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    by_frequency_desc = "sort_array(collect_list(struct(holders, signature)), false)"
    member_segments = materialize(
        join_salted(postings, materialize(shared), ["signature"], "inner")
        .groupBy("member")
        .agg(expr(f"{by_frequency_desc} AS held"))
        .join(candidates.select("member", "spare", "n_shingles"), "member")
        .selectExpr(
            "member",
            f"n_shingles + {_SET_WEIGHT} AS weight",
            "coalesce(get(held, int(spare)).holders, 0) + size(held) - spare AS centrality",
            "spare",
            "posexplode(held.signature) AS (place, signature)",
        )
        .selectExpr(
            "member", "weight", "centrality", "signature", "place >= spare AS probes"
        )
    )
    segment_leaders = member_segments.filter("probes").groupBy("signature")
    segment_leaders = materialize(
        segment_leaders.agg(expr("max(struct(centrality, member)) AS offer"))
    )
    return materialize(
        join_salted(member_segments, segment_leaders, ["signature"], "inner")
        .groupBy("member", "weight")
        .agg(
            expr("max(offer).member AS leader"),
            expr("collect_list(struct(signature, probes)) AS segments"),
        )
    )


def _link_to_leaders(
    candidates: DataFrame,
    assignments: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return verified edges ``(member, a, b)`` to leaders whose followers exceed one block.

    Followers that match their leader are already connected and need no pairwise comparison, which
    keeps the cost linear for very large groups of near duplicates.
    """

    def verify_pairs(batch: pa.RecordBatch) -> list:
        pairs = zip(as_bytes(batch["text"]), as_bytes(batch["leader_text"]))
        shingle_sets = (
            (similarity.shingles(left), similarity.shingles(right))
            for left, right in pairs
        )
        is_match = [
            similarity.links(len(a & b), len(a) + len(b)) for a, b in shingle_sets
        ]
        return batch.filter(is_match).select(["member", "a", "b"]).columns

    large_cohorts = assignments.groupBy("leader").agg(expr("sum(weight) AS weight"))
    leaders = candidates.selectExpr(
        "member AS leader", "fingerprint AS b", "text AS leader_text"
    )
    large_cohorts = materialize(
        large_cohorts.filter(f"weight > {block_shingles}").select("leader")
    )
    leaders = materialize(join_lookup(leaders, large_cohorts, ["leader"], "left_semi"))
    followers = join_lookup(
        assignments.select("member", "leader"), large_cohorts, ["leader"], "left_semi"
    )
    texts = followers.join(
        candidates.selectExpr("member", "fingerprint AS a", "text"), "member"
    )
    pairs = join_lookup(texts, leaders, ["leader"], "inner", keys_like=assignments)
    return materialize(map_texts(pairs, verify_pairs, f"member long, {_EDGES_SCHEMA}"))


def _join_tiles(
    candidates: DataFrame,
    assignments: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    spanning: bool,
) -> DataFrame:
    """Return the edges ``(a, b)`` in all tiles; if ``spanning``, only a spanning forest of each."""
    segments = assignments.selectExpr(
        "member",
        "weight",
        "settled",
        "xxhash64(leader, settled) AS cohort",
        "inline(segments)",
    )
    cohorts = segments.groupBy("signature", expr("cohort AS other"))
    cohorts = materialize(cohorts.agg(expr("max(probes) AS is_probed")))
    overlaps = materialize(
        join_salted(segments, cohorts, ["signature"], "inner")
        .filter("(probes OR is_probed) AND NOT (settled AND other = cohort)")
        .select("member", "weight", "cohort", "other")
        .distinct()
    )
    keys = ["cohort", "other"]
    block_counts = overlaps.groupBy(*keys).agg(
        expr(f"ceil(sum(weight) / {block_shingles}) AS blocks")
    )
    block_counts = materialize(block_counts.filter("blocks > 1"))
    other_counts = block_counts.selectExpr(
        "other AS cohort", "cohort AS other", "blocks AS other_blocks"
    )
    tiles = (
        join_lookup(
            join_lookup(overlaps, block_counts, keys),
            other_counts,
            keys,
            keys_like=overlaps,
        )
        .selectExpr(
            "member",
            "other",
            "xxhash64(cohort, pmod(member, coalesce(blocks, 1))) AS block",
            "explode(sequence(0L, coalesce(other_blocks, 1) - 1)) AS part",
        )
        .selectExpr(
            "member", "block", "sort_array(array(block, xxhash64(other, part))) AS tile"
        )
    )

    schema = arrow_schema(_EDGES_SCHEMA)

    def join_tile(tile: pa.Table) -> pa.Table:
        edges = _find_tile_edges(tile, similarity, spanning)
        return pa.table(list(zip(*edges)) or [[], []], schema=schema)

    return (
        tiles.join(candidates.select("member", "band", "fingerprint", "text"), "member")
        .groupBy("tile", "band")
        .applyInArrow(join_tile, _EDGES_SCHEMA)
    )


def _find_tile_edges(
    tile: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> list[list[str]]:
    """Find similar pairs within a single block or between two blocks."""
    left_block, right_block = tile["tile"][0].as_py()
    block_ids = tile["block"].to_numpy()
    band = tile["band"][0].as_py()
    if len(tile) < 2:
        return []
    texts = as_bytes(tile["text"])
    fingerprints = tile["fingerprint"].to_pylist()
    index = SegmentIndex(texts, band, similarity)
    exact_sets = ExactSets(texts, similarity)
    edges, labels = [], np.arange(len(tile))
    for query_idx, size in enumerate(index.sizes.tolist()):
        if next(similarity.bands(size)) != band:
            continue
        candidates = index.candidates(query_idx)
        is_eligible = (left_block == right_block) | (
            block_ids[candidates] != block_ids[query_idx]
        )
        candidates = candidates[is_eligible & (labels[candidates] != labels[query_idx])]
        if not len(candidates):
            continue
        matches = exact_sets.linked(query_idx, candidates)
        if spanning:
            matched_labels, first_idx = np.unique(labels[matches], return_index=True)
            labels[np.isin(labels, matched_labels)] = labels[query_idx]
            matches = matches[first_idx]
        edges += [
            sorted([fingerprints[query_idx], fingerprints[idx]]) for idx in matches
        ]
    return edges
