"""Exact n-gram Jaccard self-join using parity sketches, returning near-duplicate groups or similar pairs.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives are sketched per size band and joined on the cells that the pigeonhole principle
   requires (``parity_sketch``). Buckets with the same minimum id (``hub``) merge into one candidate group,
   so near duplicates are compared a few times rather than once per shared cell.
3. Candidate groups are split into tiles of bounded size. Each tile filters by Hamming distance and verifies
   on the full sets. When grouping, it emits only edges that merge two components. Candidate pairs are
   never materialized as rows.
4. In a group that spans several tiles, members outside the largest component are then compared with all
   the others. A group of mutual near duplicates has no such members, so it takes linear time.
5. Before step 4, each member counts the shingles unique to its component. Pairs whose counts already exceed
   the allowed difference never share a tile, so pages built from one template also take linear time.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ridgecast.functions import derive, aliased_columns, over
from ridgecast.llm.arrays import mix64, reduce_segments
from ridgecast.llm.components import connected_components
from ridgecast.llm.frames import (
    TextChunks,
    deduplicate_by_id,
    to_list_array,
    map_texts,
    filter_by_ids,
    top_k_by_count,
    columns_to_numpy,
    stored,
)
from ridgecast.llm.parcels import rebatch_arrays
from ridgecast.llm.parity_sketch import (
    SimilarityConfig,
    find_links_in_tile,
    select_prefix_cells,
    build_sketches,
)
from ridgecast.llm.text import decode_texts
from ridgecast.operators.skew import Lookup, join_lookup, broadcast_if_small
from ridgecast.session import get_task_count

MAX_COMMON_CELLS = 1 << 18
MIN_COMMON_CELL_COUNT = 16
CELLS_PER_PROFILE_BATCH = 1 << 21


def _profile_shingle_sets(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each shingle set's size and 128-bit fingerprint, and count the cells that repeat within its batch.

    A repeated cell is listed once per batch, with its count, on the first document that contains it.
    """

    def sketch_chunks(chunks: TextChunks) -> Iterator[tuple[np.ndarray, ...]]:
        for rows, texts in chunks:
            shingles, sizes = similarity.sets(texts)
            sketches = build_sketches(shingles, sizes, similarity)
            n_cells = np.bincount(sketches.sets, sketches.n_cells, len(texts)).astype(
                np.int64
            )
            fingerprints = (
                reduce_segments(np.add, hashes, sizes).view(np.int64)
                for hashes in (shingles, mix64(shingles))
            )
            yield sketches.keys, n_cells, *columns_to_numpy(
                rows, "doc_id"
            ), sizes, *fingerprints

    def profile_chunks(chunks: TextChunks) -> Iterator[dict]:
        for keys, n_cells, ids, sizes, fingerprint_a, fingerprint_b in rebatch_arrays(
            sketch_chunks(chunks), CELLS_PER_PROFILE_BATCH
        ):
            codes, unique_keys = pd.factorize(keys)
            counts = np.bincount(codes, minlength=len(unique_keys))[codes]
            emit_mask = (np.diff(np.maximum.accumulate(codes), prepend=-1) > 0) & (
                counts > 1
            )
            n_emitted = reduce_segments(np.add, emit_mask, n_cells)
            repeated_cells = {
                "keys": to_list_array(keys[emit_mask], n_emitted),
                "sightings": to_list_array(counts[emit_mask], n_emitted),
            }
            yield {
                "doc_id": ids,
                "n_shingles": sizes,
                "print_a": fingerprint_a,
                "print_b": fingerprint_b,
            } | repeated_cells

    schema = "doc_id long, n_shingles long, print_a long, print_b long, keys array<long>, sightings array<long>"
    return map_texts(documents, profile_chunks, schema)


def _collect_common_cells(profiles: DataFrame) -> pa.Table:
    """Collect up to ``MAX_COMMON_CELLS`` of the most frequent cells, each with a document that contains it.

    They determine which cells become join keys and how they are joined, but do not affect the result.
    """
    batch_counts = profiles.selectExpr(
        "doc_id", "inline(arrays_zip(keys, sightings)) AS (key, n)"
    )
    counts = (
        batch_counts.groupBy("key")
        .agg(*aliased_columns(n="sum(n)", hub="min(doc_id)"))
        .where(f"n >= {MIN_COMMON_CELL_COUNT}")
    )
    return top_k_by_count(counts, "key", MAX_COMMON_CELLS).toArrow()


def _find_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``representative`` for each document whose shingle set also occurs under a smaller id."""
    fingerprint_cols = ["print_a", "print_b"]
    non_empty = profiles.where("n_shingles > 0").select("doc_id", "print_a", "print_b")
    duplicate_groups = (
        non_empty.groupBy(*fingerprint_cols)
        .agg(*aliased_columns(representative="min(doc_id)", n="count(*)"))
        .where("n > 1")
    )
    members = join_lookup(
        non_empty, duplicate_groups.drop("n"), fingerprint_cols, "doc_id"
    )
    return members.where("doc_id != representative").select("doc_id", "representative")


def _build_candidate_groups(
    documents: DataFrame,
    copies: DataFrame,
    common_cells: pa.Table,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``hub``, ``doc_id`` and ``n_shingles`` rows such that any two similar representatives share a hub.

    Common cells have a precomputed hub, so only the remaining cells, which have no hot keys, are shuffled by key.
    """
    common_keys, counts, hubs = columns_to_numpy(common_cells, "key", "n", "hub")
    commonness = np.append(np.frexp(counts)[1], 0).astype(np.int64)

    def select_join_keys(chunks: TextChunks) -> Iterator[dict]:
        index = pd.Index(common_keys)
        for rows, texts in chunks:
            shingles, sizes = similarity.sets(texts)
            sketches = build_sketches(shingles, sizes, similarity)
            common_idx = index.get_indexer(sketches.keys)
            prefix = select_prefix_cells(
                sketches, similarity.reach(sizes), commonness[common_idx]
            )
            doc_idx = np.repeat(sketches.sets, sketches.n_cells)
            rare = prefix[common_idx[prefix] < 0]
            common = prefix[common_idx[prefix] >= 0]
            yield {
                "doc_id": rows["doc_id"],
                "n_shingles": sizes,
                "keys": to_list_array(
                    sketches.keys[rare],
                    np.bincount(doc_idx[rare], minlength=len(texts)),
                ),
                "hubs": to_list_array(
                    hubs[common_idx[common]],
                    np.bincount(doc_idx[common], minlength=len(texts)),
                ),
            }

    cells = map_texts(
        documents,
        select_join_keys,
        "doc_id long, n_shingles long, keys array<long>, hubs array<long>",
    )
    cells = stored(cells.join(copies, "doc_id", "left_anti"))
    buckets = derive(
        cells.selectExpr("doc_id", "explode(keys) AS key"),
        hub=f"min(doc_id) {over(['key'])}",
        members=f"count(*) {over(['key'])}",
    )
    memberships = (
        buckets.where("members > 1")
        .select("hub", "doc_id")
        .union(cells.selectExpr("explode(hubs)", "doc_id"))
    )
    return memberships.distinct().join(cells.select("doc_id", "n_shingles"), "doc_id")


def _block_count_expr(tile_rows: int) -> str:
    """Return SQL for a group's block count, targeting ``tile_rows`` texts or 1,000 times as many shingles per block."""
    return f"int(ceil(greatest(count(*), least(sum(n_shingles) / 1000, count(*) * {tile_rows})) / {tile_rows}))"


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating each group's minimum-id member to all its tiles to connect them."""
    tiles = derive(
        members,
        row="explode(if(doc_id = least, sequence(0, blocks - 1), array(pmod(hash(hub, doc_id), blocks))))",
    )
    return tiles.selectExpr(
        "hub", "row", "row AS column", "false AS side", "doc_id", "doc_id AS label"
    )


def _with_slack(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each member's ``SimilarityConfig.slack``, based on how many of its shingles are unique to its ``label``.

    Members that share no shingle with another label cannot match one, and are dropped.
    """

    def explode_shingles(chunks: TextChunks) -> Iterator[dict]:
        for rows, chunk_texts in chunks:
            shingles, sizes = similarity.sets(chunk_texts)
            ids, labels = (
                np.repeat(column, sizes)
                for column in columns_to_numpy(rows, "doc_id", "label")
            )
            yield {"shingle": shingles.view(np.int64), "doc_id": ids, "label": labels}

    labelled = texts.join(
        broadcast_if_small(members.select("doc_id", "label").distinct()), "doc_id"
    )
    doc_shingles = map_texts(
        labelled, explode_shingles, "shingle long, doc_id long, label long"
    )
    shared = (
        doc_shingles.groupBy("shingle")
        .agg(*aliased_columns(is_shared="min(label) < max(label)"))
        .where("is_shared")
    )
    shared_counts = (
        join_lookup(doc_shingles, shared.select("shingle"), ["shingle"], "doc_id")
        .groupBy("doc_id")
        .count()
    )
    slack = similarity.slack(F.col("n_shingles"), F.col("n_shingles") - F.col("count"))
    return members.join(broadcast_if_small(shared_counts), "doc_id").withColumn(
        "slack", slack
    )


def _build_cross_block_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Build one tile per pair of blocks that could produce a new edge.

    A new edge needs a member with ``is_stray`` set and a member with non-negative ``slack``. These flags form the
    two-bit mask ``kind``, so the bitwise OR of a pair's kinds must have both bits set. All members of a block have
    the same kind, which is the block number modulo 4.
    """
    members = derive(members, kind="2 * int(is_stray) + int(slack >= 0)")
    kind_stats = Lookup.of(
        members.groupBy("hub", "kind").agg(
            *aliased_columns(
                blocks=_block_count_expr(tile_rows), most_slack="max(slack)"
            )
        )
    )
    assignments = derive(
        join_lookup(members, kind_stats, ["hub", "kind"], "doc_id"),
        own="4 * pmod(hash(doc_id), blocks) + kind",
        partner="explode(filter(sequence(0, 3), other -> (other | kind) = 3))",
    ).selectExpr("hub", "doc_id", "label", "slack", "own", "partner AS kind")
    eligible = join_lookup(assignments, kind_stats, ["hub", "kind"], "doc_id").where(
        "slack + most_slack >= 0"
    )
    return derive(
        eligible, other="explode(sequence(kind, 4 * blocks - 1, 4))"
    ).selectExpr(
        "hub",
        "least(own, other) AS row",
        "greatest(own, other) AS column",
        "own > other AS side",
        "doc_id",
        "label",
    )


def _find_unresolved_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of candidate groups that span several components.

    ``label`` is the member's component, and ``is_stray`` is true outside the group's largest component.
    """
    labelled = members.join(components, F.expr("doc_id = high"), "left")
    labelled = stored(
        labelled.selectExpr(
            "hub", "doc_id", "n_shingles", "coalesce(low, doc_id) AS label"
        )
    )
    sizes = labelled.groupBy("hub", "label").count()
    largest = sizes.groupBy("hub").agg(
        *aliased_columns(main="max(struct(count, label)).label", labels="count(*)")
    )
    return derive(
        join_lookup(labelled, largest.where("labels > 1"), ["hub"], "doc_id"),
        is_stray="label != main",
    )


def _filled(tiles: DataFrame, texts: DataFrame) -> GroupedData:
    tile_cols = ["hub", "row", "column"]
    return (
        texts.join(broadcast_if_small(tiles), "doc_id")
        .repartition(get_task_count(texts), *tile_cols)
        .groupBy(*tile_cols)
    )


def _verified_links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``high``, ``low`` edges between labels that span the connected components of each tile."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        labels, sides = columns_to_numpy(tile, "label", "side")
        merged = labels.copy()
        for i, j, _ in find_links_in_tile(
            decode_texts(tile["text"]), merged, sides, similarity
        ):
            low, high = sorted(merged[[i, j]])
            merged[merged == high] = low
        return pa.table(
            {"high": labels[merged < labels], "low": merged[merged < labels]}
        )

    return stored(
        _filled(tiles, texts).applyInArrow(find_spanning_edges, "high long, low long")
    )


class _Candidates(NamedTuple):
    """The result of candidate generation, including the candidate groups' ``members`` and their ``texts``."""

    similarity: SimilarityConfig
    census: DataFrame
    copies: DataFrame
    members: DataFrame
    texts: DataFrame


def _generate_candidates(
    documents: DataFrame, width: int, threshold: float, tile_rows: int
) -> _Candidates:
    similarity = SimilarityConfig(width, Fraction(threshold).limit_denominator(10_000))
    documents = deduplicate_by_id(
        documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    )
    profiles = stored(_profile_shingle_sets(documents, similarity))
    copies = broadcast_if_small(_find_exact_duplicates(profiles))
    members = stored(
        _build_candidate_groups(
            documents, copies, _collect_common_cells(profiles), similarity
        )
    )
    group_stats = members.groupBy("hub").agg(
        *aliased_columns(
            n="count(*)", least="min(doc_id)", blocks=_block_count_expr(tile_rows)
        )
    )
    members = join_lookup(members, group_stats.where("n > 1"), ["hub"], "doc_id")
    return _Candidates(
        similarity,
        profiles,
        copies,
        members,
        stored(filter_by_ids(documents, members, "left_semi")),
    )


def find_near_duplicate_groups(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, tile_rows: int = 256
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set is its distinct ``width``-word
    shingles, or its whole word sequence if that is shorter. Two documents are linked when their Jaccard similarity
    is at least ``threshold``, tested in integer arithmetic with no false negatives. Null or blank text has an empty
    set and matches nothing. Ids must be integers; rows with a null id are dropped, and repeated ids are
    deduplicated. ``tile_rows`` controls task size and does not affect the result.
    """
    similarity, profiles, copies, members, texts = _generate_candidates(
        documents, width, threshold, tile_rows
    )
    components = connected_components(
        _verified_links(_build_intra_block_tiles(members), texts, similarity)
    )
    if not (multi_block_members := members.where("blocks > 1")).isEmpty():
        tiles = _build_cross_block_tiles(
            _with_slack(
                _find_unresolved_groups(multi_block_members, components),
                texts,
                similarity,
            ),
            tile_rows,
        )
        components = connected_components(
            _verified_links(tiles, texts, similarity).union(components)
        )

    with_representatives = profiles.select("doc_id", "n_shingles").join(
        copies, "doc_id", "left"
    )
    with_components = with_representatives.join(
        components, F.expr("coalesce(representative, doc_id) = high"), "left"
    )
    return with_components.selectExpr(
        "doc_id", "n_shingles", "coalesce(low, representative, doc_id) AS component_id"
    )


class SimilarPairs(NamedTuple):
    """Similar pairs of representatives (``links``), and the ``representative`` of each exact duplicate (``copies``)."""

    links: DataFrame
    copies: DataFrame


def find_similar_pairs(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, tile_rows: int = 256
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, as ``low`` id, ``high`` id and ``similarity``.

    Each set is represented by its minimum id. A cluster of mutual near duplicates has quadratically many pairs,
    so prefer ``find_near_duplicate_groups``, which uses the same matching rules, unless the pairs are needed.
    """
    similarity, _, copies, members, texts = _generate_candidates(
        documents, width, threshold, tile_rows
    )

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        ids, sides = columns_to_numpy(tile, "label", "side")
        matches = np.array(
            list(find_links_in_tile(decode_texts(tile["text"]), ids, sides, similarity))
        ).reshape(-1, 3)
        low, high = np.sort(ids[matches[:, :2].astype(int)]).T
        return pa.table({"low": low, "high": high, "similarity": matches[:, 2]})

    singletons = derive(
        members.select("hub", "doc_id", "n_shingles"), is_stray="true", label="doc_id"
    )
    tiles = _build_cross_block_tiles(
        _with_slack(singletons, texts, similarity), tile_rows
    )
    links = _filled(tiles, texts).applyInArrow(
        find_tile_pairs, "low long, high long, similarity double"
    )
    return SimilarPairs(links.distinct(), copies)


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the minimum-id row of each group from ``find_near_duplicate_groups``, preserving all columns."""
    groups = find_near_duplicate_groups(
        documents := deduplicate_by_id(documents), width, threshold
    )
    return filter_by_ids(documents, groups.where("doc_id != component_id"), "left_anti")
