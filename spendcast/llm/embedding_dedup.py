"""Near-duplicate detection for embeddings using an epsilon grid order (EGO) join.

For unit vectors, cosine similarity >= c is equivalent to distance <= epsilon = sqrt(2 - 2c), and
projecting onto principal axes never increases a distance. Vectors are sorted by grid cells of
width epsilon. Intervals of the sorted sequence are then joined recursively, first across the
cluster and then within each task, pruning interval pairs whose projections are more than epsilon
apart. The result is exact. The speedup depends on the data: pruning has little effect on vectors
spread evenly over many dimensions.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    lpad,
    size,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from spendcast.llm.components import connected_components, spanning_forest
from spendcast.llm.joins import join_groups, materialize_with_join_hint
from spendcast.operators.ordering import with_group_position
from spendcast.sources.scratch import ScratchWorkspace, materialize, workspace

# Blocking key: vectors are only compared if they match on these columns.
_VECTOR_SPACE_KEY = ["label", "dimensions"]
# Maximum number of coordinates used for PCA, which bounds the size of the covariance matrix.
_MAX_COORDINATES = 512
# Maximum total coordinates per block, which bounds task memory for high-dimensional vectors.
_MAX_BLOCK_COORDINATES = 2**21
_FAN_OUT = 16
_LEAF_SIZE = 256
_ROUNDING_MARGIN = 1e-6


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    grid_axes: int = 8,
    block_size: int = 32_768,
) -> DataFrame:
    """Match rows with the same ``label`` and an ``embedding`` cosine similarity >= ``min_cosine``.

    Returns one row per ``vec_id`` with ``n_links`` (number of direct matches), ``component_id``
    (minimum id in its connected component) and ``kept`` (true for that minimum id). Each task loads
    two blocks of up to ``block_size`` vectors. Neither that nor ``grid_axes`` affects the result.

    A vector never matches if it is null, empty or all zero, contains a null or non-finite value,
    or has a null label. Vectors of different dimensions never match. Exact duplicates are compared
    once, but every occurrence is counted. Rows with a null id are dropped, and duplicate ids are
    resolved to the maximum (label, embedding). Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    epsilon = math.sqrt(2 - 2 * min_cosine) + _ROUNDING_MARGIN
    with workspace(vectors.sparkSession, "embedding-duplicates") as scratch:
        rows = _deduplicate_by_id(vectors)
        digests = scratch.store(_hash_vectors(rows), "digests")
        invalid_ids = digests.filter(col("digest").isNull()).select("vec_id")
        duplicates = _group_exact_duplicates(
            digests.filter(col("digest").isNotNull()), scratch
        )
        unique_vectors = _deduplicate_vectors(rows, duplicates, invalid_ids)

        axes = compute_principal_axes(unique_vectors, grid_axes)
        ordered = _assign_grid_blocks(
            unique_vectors, axes, epsilon, block_size, scratch
        )
        tiles = find_candidate_block_pairs(ordered, axes.shape[1], epsilon)
        matches = scratch.store(
            _join_tiles(ordered, tiles, axes, min_cosine, epsilon), "found"
        )
        components = connected_components(matches.select("vec_id", "root"), scratch)

        link_counts = matches.groupBy("vec_id").agg(F.sum("links").alias("links"))
        n_links = (coalesce("links", lit(0)) + col("size") - 1).alias("n_links")
        representatives = scratch.store(
            ordered.join(link_counts, "vec_id", "left")
            .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .withColumn("component_id", coalesce("component", "vec_id"))
            .select(col("vec_id").alias("original"), "size", n_links, "component_id"),
            "originals",
        )
        singletons = representatives.filter(col("size") == 1).drop("size")
        duplicate_groups = representatives.filter(col("size") > 1)
        result = (
            join_groups(duplicates.drop("size"), duplicate_groups, "original", "vec_id")
            .select("vec_id", "n_links", "component_id")
            .union(singletons)
            .union(invalid_ids.select("vec_id", lit(0), "vec_id"))
        )
        is_kept = col("vec_id") == col("component_id")
        return materialize(result.withColumn("kept", is_kept), "embedding-duplicates")


def compute_principal_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Return the top ``n_axes`` principal axes of the normalized vectors as matrix columns."""
    max_dimensions = vectors.agg(F.max(size("embedding"))).first()[0] or 1
    width = min(max_dimensions, _MAX_COORDINATES)

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.insert(
                _normalize_embeddings(batch["embedding"], width), 0, 1.0, axis=1
            )
            total += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "moment": total[total != 0]}
        )

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_second_moments, "cell long, moment double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments.flat[sums["cell"].to_numpy()] = sums["moment"].to_numpy()
    moments /= max(moments[0, 0], 1)
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :n_axes]


def find_candidate_block_pairs(
    ordered: DataFrame, n_axes: int, epsilon: float
) -> DataFrame:
    """Return the block pairs (``left`` <= ``right``) that may contain points within ``epsilon``.

    Each label starts as a single interval paired with itself. Each iteration subdivides the
    remaining pairs and prunes those whose bounding boxes are more than ``epsilon`` apart.
    """
    coordinates = [col("point")[axis].cast("double") for axis in range(n_axes)]
    bounds = array(
        *(struct(F.min(x).alias("low"), F.max(x).alias("high")) for x in coordinates)
    )
    child_index = explode(lit(list(range(_FAN_OUT))))
    squared_gaps = zip_with(
        "left_box",
        "right_box",
        lambda a, b: greatest(a["low"] - b["high"], b["low"] - a["high"], lit(0.0))
        ** 2,
    )
    is_within_epsilon = (
        aggregate(squared_gaps, lit(0.0), lambda acc, x: acc + x) <= epsilon**2
    )

    max_block = ordered.agg(F.max("block")).first()[0] or 0
    spans = [1]
    while spans[0] * _FAN_OUT <= max_block:
        spans.insert(0, spans[0] * _FAN_OUT)
    root_interval = lit(0).cast("long")
    pairs = ordered.select(
        *_VECTOR_SPACE_KEY, root_interval.alias("left"), root_interval.alias("right")
    ).distinct()
    for span in spans:
        boxes = ordered.groupBy(*_VECTOR_SPACE_KEY, _int_divide("block", span)).agg(
            bounds
        )
        for side in ("left", "right"):
            pairs = (
                pairs.withColumn("part", child_index)
                .withColumn(side, col(side) * _FAN_OUT + col("part"))
                .join(
                    boxes.toDF(*_VECTOR_SPACE_KEY, side, f"{side}_box"),
                    [*_VECTOR_SPACE_KEY, side],
                )
            )
        pairs = pairs.filter((col("left") <= col("right")) & is_within_epsilon)
        pairs = pairs.select(*_VECTOR_SPACE_KEY, "left", "right")
    return pairs


def _int_divide(column: str, divisor: Column | int) -> Column:
    return call_function("div", col(column), lit(divisor))


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Return one row per id, shuffling only the vectors that have duplicate ids."""
    rows = vectors.select(col("vec_id").cast("long"), "label", "embedding")
    rows = rows.filter(col("vec_id").isNotNull())
    counts = rows.groupBy("vec_id").count()
    duplicate_ids = materialize_with_join_hint(
        counts.filter(col("count") > 1).select("vec_id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return rows
    max_per_id = (
        rows.join(duplicate_ids, "vec_id", "left_semi")
        .groupBy("vec_id")
        .agg(F.max(struct("label", "embedding")).alias("row"))
        .select("vec_id", "row.*")
    )
    return rows.join(duplicate_ids, "vec_id", "left_anti").union(max_per_id)


def _hash_vectors(rows: DataFrame) -> DataFrame:
    """Return each id with a 128-bit ``digest`` of its label and vector, or null if invalid."""
    is_valid = (
        col("label").isNotNull()
        & forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
        & exists("embedding", lambda x: x != 0)
    )
    hex_hashes = [F.hex(xxhash64(lit(seed), "label", "embedding")) for seed in (0, 1)]
    digest = unhex(concat(*(lpad(hex_hash, 16, "0") for hex_hash in hex_hashes)))
    return rows.select("vec_id", when(is_valid, digest).alias("digest"))


def _group_exact_duplicates(digests: DataFrame, scratch: ScratchWorkspace) -> DataFrame:
    """Return ids that share a digest, with their group's minimum id (``original``) and ``size``."""
    groups = digests.groupBy("digest").agg(
        F.min("vec_id").alias("original"), count("*").alias("size")
    )
    duplicate_groups = scratch.store(groups.filter(col("size") > 1), "shared-vectors")
    return scratch.store(
        join_groups(digests, duplicate_groups, "digest", "vec_id").drop("digest"),
        "copies",
    )


def _deduplicate_vectors(
    rows: DataFrame, duplicates: DataFrame, invalid_ids: DataFrame
) -> DataFrame:
    """Return one row per distinct valid vector, with its occurrence count as ``size``."""
    weight = when(col("vec_id") == col("original"), col("size")).otherwise(0)
    weights = duplicates.select("vec_id", weight.alias("size")).union(
        invalid_ids.select("*", lit(0))
    )
    weighted = rows.join(
        materialize_with_join_hint(weights, "vector-counts"), "vec_id", "left"
    ).fillna({"size": 1})
    return weighted.filter(col("size") > 0)


def _assign_grid_blocks(
    vectors: DataFrame,
    axes: np.ndarray,
    epsilon: float,
    block_size: int,
    scratch: ScratchWorkspace,
) -> DataFrame:
    """Add the projected ``point``, its ``position`` in the label's grid order and its ``block``."""

    @arrow_udf("array<float>")
    def project(embeddings: pa.Array) -> pa.Array:
        points = (_normalize_embeddings(embeddings, len(axes)) @ axes).astype(
            np.float32
        )
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * axes.shape[1], points.ravel()
        )

    projected = vectors.withColumns(
        {"dimensions": size("embedding"), "point": project("embedding")}
    )
    grid_cell = [floor(col("point")[axis] / epsilon) for axis in range(axes.shape[1])]
    ordered = with_group_position(
        projected, _VECTOR_SPACE_KEY, [*grid_cell, col("vec_id")], scratch.store
    )
    rows_per_block = least(
        lit(block_size), ceil(_MAX_BLOCK_COORDINATES / col("dimensions"))
    )
    return ordered.withColumn("block", _int_divide("position", rows_per_block)).drop(
        "group_size"
    )


def _join_tiles(
    ordered: DataFrame,
    tiles: DataFrame,
    axes: np.ndarray,
    min_cosine: float,
    epsilon: float,
) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, axes, min_cosine, epsilon)

    blocks = tiles.withColumn("block", explode(array_distinct(array("left", "right"))))
    return (
        ordered.drop("point")
        .join(
            materialize_with_join_hint(blocks, "tiles"), [*_VECTOR_SPACE_KEY, "block"]
        )
        .groupBy(*_VECTOR_SPACE_KEY, "left", "right")
        .applyInArrow(join_tile, "vec_id long, links long, root long")
    )


def _join_tile(
    tile: pa.Table, axes: np.ndarray, min_cosine: float, epsilon: float
) -> pa.Table:
    """Return each matched vector's link count and component root within one block pair."""
    tile = tile.sort_by("position")
    ids, weights, blocks = (
        tile[name].to_numpy() for name in ("vec_id", "size", "block")
    )
    normalized = _normalize_embeddings(
        tile["embedding"].combine_chunks(), tile["dimensions"][0].as_py()
    )
    points = np.asfortranarray(normalized[:, : len(axes)] @ axes[: normalized.shape[1]])
    # A float32 prefilter prunes most leaves; its error is less than one rounding per coordinate.
    normalized_f32 = normalized.astype(np.float32)
    prune_threshold = min_cosine - (normalized.shape[1] + 2) * float(
        np.finfo(np.float32).eps
    )
    left_block = slice(0, np.searchsorted(blocks, blocks[0], side="right"))
    right_block = slice(np.searchsorted(blocks, blocks[-1]), len(ids))

    link_counts = np.zeros(len(ids), np.int64)
    forests = [np.empty((2, 0), np.int64)]
    for left, right in _find_candidate_intervals(
        points, left_block, right_block, epsilon
    ):
        if (normalized_f32[left] @ normalized_f32[right].T).max() < prune_threshold:
            continue
        adjacency = normalized[left] @ normalized[right].T >= min_cosine
        if left == right:
            adjacency = np.triu(adjacency, 1)
        if adjacency.any():
            link_counts[left] += adjacency @ weights[right]
            link_counts[right] += weights[left] @ adjacency
            rows, columns = np.nonzero(adjacency)
            forests.append(spanning_forest(rows + left.start, columns + right.start))
    nodes, root_indices = spanning_forest(*np.hstack(forests))
    roots = ids.copy()
    roots[nodes] = ids[root_indices]
    return pa.table({"vec_id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _find_candidate_intervals(
    points: np.ndarray, left: slice, right: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two intervals, pruning distant pairs and yielding leaf-sized ones."""
    if left.stop - left.start < right.stop - right.start:
        left, right = right, left
    a, b = points[left], points[right]
    gaps = np.maximum(
        a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)
    ).clip(0)
    if gaps @ gaps > epsilon**2:
        return
    if len(a) <= _LEAF_SIZE:
        yield left, right
        return
    middle = (left.start + left.stop) // 2
    low = slice(left.start, middle)
    high = slice(middle, left.stop)
    self_pairs = [(low, low), (low, high), (high, high)]
    cross_pairs = [(low, right), (high, right)]
    for pair in self_pairs if left == right else cross_pairs:
        yield from _find_candidate_intervals(points, *pair, epsilon)


def _normalize_embeddings(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize each vector, then truncate or zero-pad it to ``width`` coordinates."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix[:, :width] / np.linalg.norm(matrix, axis=1, keepdims=True)
