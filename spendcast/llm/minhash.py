"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-shaped candidates.

Identical shingle sets are deduplicated first, so exact copies add no further cost. Each LSH bucket
then yields one candidate pair per member, pairing it with the most central member (the hub).
Members that don't match the hub may still match each other, so they are compared exactly in tiles
of bounded size.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from spendcast.llm.components import EDGE_SCHEMA, connected_components, spanning_forest
from spendcast.llm.joins import (
    join_groups,
    find_hot_keys,
    materialize_with_join_hint,
    salted_join,
)
from spendcast.llm.shingles import Banding, build_shingle_sets, sketch_documents
from spendcast.sources.scratch import ScratchWorkspace, materialize, workspace

# Each document counts as at least this many shingles, which also caps the documents per block.
_MIN_COST = 500
_COLUMN_BATCH_SIZE = 1024
_PROBE_BATCH_SIZE = 64


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its
    connected component), ``kept`` (whether it has that id) and ``n_rows`` (the number of input
    rows with this ``doc_id``). Every edge is verified against the full shingle sets. The LSH bands
    are chosen so that about one in a million pairs exactly at the threshold shares no bucket.
    ``block_shingles`` bounds memory per task and doesn't affect the result.

    Null, empty or blank texts have no shingles and match nothing. Rows with a null id are dropped.
    For duplicate ids, the row with the most shingles is used. Texts are never truncated, and other
    columns are ignored.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "similarity must lie in (0, 1], and a shingle needs at least one word"
        )
    threshold = Fraction(str(similarity))
    docs = docs.select("doc_id", "text").filter(col("doc_id").isNotNull())
    with workspace(docs.sparkSession, "near-duplicates") as scratch:
        row_sketches = sketch_documents(
            docs, shingle_words, Banding.for_similarity(similarity)
        )
        sketches = scratch.store(_deduplicate_by_id(row_sketches), "sketches")
        non_empty = sketches.filter(col("n_shingles") > 0)
        distinct_sets = scratch.store(_group_identical_sets(non_empty), "equal-sets")

        members = _get_bucket_members(distinct_sets, scratch)
        candidates = materialize_with_join_hint(
            members.select("doc_id").distinct(), "candidates"
        )
        candidate_docs = docs.join(candidates, "doc_id", "left_semi")
        shingle_sets = scratch.store(
            _build_candidate_shingle_sets(candidate_docs, sketches, shingle_words),
            "sets",
        )
        spokes = members.filter(col("doc_id") != col("hub"))
        hub_edges = scratch.store(
            _verify_hub_pairs(spokes, shingle_sets, threshold), "stars"
        )
        unresolved = _find_unresolved_members(
            spokes, hub_edges, shingle_sets, threshold, scratch
        )
        tile_edges = _find_edges_by_tile(
            unresolved, shingle_sets, threshold, block_shingles, scratch
        )
        components = connected_components(hub_edges.union(tile_edges), scratch)

        labels = distinct_sets.join(
            components, distinct_sets["doc_id"] == components["node"], "left"
        ).select(
            "digest", "size", coalesce("component", "doc_id").alias("component_id")
        )
        columns = ["doc_id", "n_shingles", "n_rows"]
        labelled_docs = join_groups(
            non_empty.select(*columns, "digest"),
            scratch.store(labels, "labels"),
            "digest",
            "doc_id",
        )
        empty_docs = sketches.filter(col("n_shingles") == 0).select(*columns, "doc_id")
        all_docs = labelled_docs.select(*columns, "component_id").union(empty_docs)
        is_kept = (col("doc_id") == col("component_id")).alias("kept")
        result = all_docs.select(
            "doc_id", "n_shingles", "component_id", is_kept, "n_rows"
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id or no words are retained.
    """
    groups = find_near_duplicates(docs, shingle_words, similarity)
    has_duplicate_id = col("n_rows") > 1
    excluded_ids = materialize_with_join_hint(
        groups.filter(~col("kept") | has_duplicate_id).select("doc_id"), "duplicates"
    )
    unique_docs = docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
    duplicate_ids = groups.filter(col("kept") & has_duplicate_id)
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_ids = materialize_with_join_hint(
        duplicate_ids.select("doc_id"), "repeated-ids"
    )
    duplicate_rows = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_semi"
    )
    return unique_docs.union(duplicate_rows.dropDuplicates(["doc_id", "text"]))


def _meets_jaccard_threshold(
    intersection_size: Column | np.ndarray,
    total_size: Column | np.ndarray,
    threshold: Fraction,
) -> Column | np.ndarray:
    """Check Jaccard similarity against ``threshold``; ``total_size`` sums both sets' sizes."""
    return (
        intersection_size * threshold.denominator
        >= (total_size - intersection_size) * threshold.numerator
    )


def _deduplicate_by_id(sketches: DataFrame) -> DataFrame:
    largest_sketch = F.max(struct("n_shingles", "digest", "buckets")).alias("sketch")
    deduplicated = sketches.groupBy("doc_id").agg(
        largest_sketch, count("*").alias("n_rows")
    )
    return deduplicated.select("doc_id", "n_rows", "sketch.*")


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, represented by its smallest ``doc_id``."""
    return sketches.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("size"),
        first("buckets").alias("buckets"),
    )


def _get_bucket_members(
    distinct_sets: DataFrame, scratch: ScratchWorkspace
) -> DataFrame:
    """Return the members of every bucket with multiple members, along with the bucket's ``hub``.

    The hub is the member with the largest total size of shared buckets. Among edited copies of a
    document this is the original, which most of the copies resemble. Buckets with identical
    membership are deduplicated.
    """
    memberships = distinct_sets.select("doc_id", explode("buckets").alias("bucket"))
    bucket_sizes = (
        memberships.groupBy("bucket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    collisions = join_groups(
        memberships, scratch.store(bucket_sizes, "bucket-sizes"), "bucket", "doc_id"
    )
    doc_centrality = collisions.groupBy("doc_id").agg(
        F.sum("size").alias("centrality"), collect_set("bucket").alias("buckets")
    )
    set_sizes = distinct_sets.select("doc_id", "n_shingles")
    scored_members = scratch.store(
        doc_centrality.join(set_sizes, "doc_id"), "centrality"
    ).select("doc_id", "n_shingles", "centrality", explode("buckets").alias("bucket"))
    bucket_hubs = (
        scored_members.groupBy("bucket")
        .agg(
            max_by("doc_id", struct("centrality", "doc_id")).alias("hub"),
            count("*").alias("size"),
            F.min("n_shingles").alias("fewest_shingles"),
            bit_xor(xxhash64("doc_id")).alias("roster"),
        )
        .groupBy("hub", "size", "fewest_shingles", "roster")
        .agg(F.min("bucket").alias("bucket"))
        .drop("roster")
    )
    members = join_groups(
        scored_members, scratch.store(bucket_hubs, "hubs"), "bucket", "doc_id"
    )
    return scratch.store(members.drop("centrality"), "members")


def _build_candidate_shingle_sets(
    candidates: DataFrame, sketches: DataFrame, shingle_words: int
) -> DataFrame:
    """Build full shingle sets for candidates only, to avoid storing them for the whole corpus."""
    shingle_sets = build_shingle_sets(candidates, shingle_words)
    if not sketches.filter(col("n_rows") > 1).isEmpty():
        shingle_sets = shingle_sets.distinct().join(
            sketches, ["doc_id", "digest"], "left_semi"
        )
    return shingle_sets.select("doc_id", "shingles")


def _verify_hub_pairs(
    spokes: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``(doc_id, hub)`` pairs whose full shingle sets meet the threshold.

    A single hub can cover a large part of the corpus, so hot keys are salted to limit join skew.
    """
    pairs = materialize_with_join_hint(
        spokes.select("doc_id", "hub").distinct(), "spokes"
    )
    hub_sizes = materialize_with_join_hint(
        pairs.groupBy("hub").agg(count("*").alias("size")), "star-sizes"
    )
    hub_sets = shingle_sets.toDF("hub", "hub_shingles").join(
        hub_sizes, "hub", "left_semi"
    )
    spoke_sets = shingle_sets.join(pairs, "doc_id")
    joined = salted_join(
        spoke_sets, hub_sets, "hub", "doc_id", find_hot_keys(hub_sizes, "hub"), "merge"
    )
    intersection_size = size(array_intersect("shingles", "hub_shingles")).cast("long")
    is_similar = _meets_jaccard_threshold(
        intersection_size, size("shingles") + size("hub_shingles"), threshold
    )
    return joined.filter(is_similar).select("doc_id", "hub")


def _find_unresolved_members(
    spokes: DataFrame,
    hub_edges: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    scratch: ScratchWorkspace,
) -> DataFrame:
    """Return members that could still match each other, from buckets with an unmatched member.

    The ``stray`` column flags members that didn't match their hub. Shingles unique to one member
    of these buckets can't be in any intersection. This gives an upper bound on a member's
    similarity within its bucket, which prunes most unmatched members without a comparison.
    """
    flagged_spokes = (
        spokes.filter(col("size") > 2)
        .drop("size")
        .join(hub_edges.withColumn("stray", lit(False)), ["doc_id", "hub"], "left")
        .fillna({"stray": True})
    )
    unresolved_buckets = (
        flagged_spokes.groupBy("bucket")
        .agg(count("*").alias("size"), bool_or("stray").alias("has_stray"))
        .filter("has_stray")
    )
    members = join_groups(
        flagged_spokes,
        scratch.store(unresolved_buckets, "open-buckets"),
        "bucket",
        "doc_id",
    )
    members = scratch.store(members, "open-members")
    unique_shingle_counts = (
        shingle_sets.join(members.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    max_intersection = col("n_shingles") - coalesce("private", lit(0))
    min_total_size = col("n_shingles") + greatest("fewest_shingles", max_intersection)
    candidates = members.join(unique_shingle_counts, "doc_id", "left").filter(
        _meets_jaccard_threshold(max_intersection, min_total_size, threshold)
    )
    return scratch.store(
        candidates.select("bucket", "doc_id", "n_shingles", "stray"), "unsettled"
    )


def _find_edges_by_tile(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
    scratch: ScratchWorkspace,
) -> DataFrame:
    """Find edges by comparing each bucket's unmatched members with its members, tile by tile.

    A tile pairs one block of unmatched members with one block of all members.
    """
    cost = greatest("n_shingles", lit(_MIN_COST)) / block_shingles
    grids = members.groupBy("bucket").agg(
        count("*").alias("size"),
        ceil(F.sum(when(col("stray"), cost))).alias("rows"),
        ceil(F.sum(cost)).alias("columns"),
    )
    grids = scratch.store(grids.filter((col("rows") > 0) & (col("size") > 1)), "grids")

    def assign_block(count_col: str) -> Column:
        return pmod(xxhash64("doc_id"), count_col)

    def list_blocks(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    member_tiles = transform(
        list_blocks("rows"), lambda row: array("bucket", row, assign_block("columns"))
    )
    probe_tiles = transform(
        list_blocks("columns"),
        lambda column: array("bucket", assign_block("rows"), column),
    )
    tiles = when(col("stray"), array_union(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )
    tile_assignments = (
        join_groups(members, grids, "bucket", "doc_id")
        .withColumn("tile", explode(tiles))
        .withColumn("probe", col("stray") & (col("tile")[1] == assign_block("rows")))
        .select("tile", "doc_id", "probe")
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        is_probe = tile["probe"].to_numpy()
        shingles = tile["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        intersections = _intersection_sizes(
            shingles.flatten().to_numpy(), sizes, is_probe
        )
        probe_ids = ids[is_probe]
        probe_sizes = sizes[is_probe]
        forests = [np.empty((2, 0), np.int64)]
        for start in range(0, len(intersections), _PROBE_BATCH_SIZE):
            batch = slice(start, start + _PROBE_BATCH_SIZE)
            total_sizes = probe_sizes[batch, None] + sizes
            left, right = np.nonzero(
                _meets_jaccard_threshold(intersections[batch], total_sizes, threshold)
            )
            forests.append(spanning_forest(probe_ids[batch][left], ids[right]))
        node, parent = spanning_forest(*np.hstack(forests))
        return pa.table({"node": node, "parent": parent})

    edges = (
        tile_assignments.join(shingle_sets, "doc_id")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, EDGE_SCHEMA)
    )
    return scratch.store(edges, "tile-links")


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, is_probe: np.ndarray
) -> np.ndarray:
    """Count the shingles each probe shares with every other set, given the sets concatenated."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    equals_previous = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = equals_previous | np.append(equals_previous[1:], False)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    intersections = np.zeros((is_probe.sum(), len(sizes)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros((len(sizes), columns[batch][-1] - start + 1), np.float32)
        incidence[set_indices[batch], columns[batch] - start] = 1
        np.add(
            intersections,
            incidence[is_probe] @ incidence.T,
            out=intersections,
            casting="unsafe",
        )
    return intersections
