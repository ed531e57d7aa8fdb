"""Pack document pieces into training sequences using non-negative least squares.

Only the length histogram is collected to the driver. The resulting plan maps ranges of ranks within
each length bucket to sequences, and each piece finds its sequence by joining to that plan.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    when,
    xxhash64,
)

from spendcast.llm.packing_plan import PackingPattern, plan_packing
from spendcast.llm.tokens import BYTES_PER_TOKEN_ID
from spendcast.operators.ordering import with_group_position
from spendcast.sources.scratch import materialize
from spendcast.sources.tables import create_small_df

_RANK_RANGE_SCHEMA = (
    "size long, first_rank long, end_rank long, per_sequence long, first_sequence long"
)


def pack_pieces(
    pieces: DataFrame, window: int = 2048, depth: int = 3, length_classes: int = 512
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to pieces with ``doc_id, start, length``.

    Lengths are rounded up into at most ``length_classes`` buckets and planned in combinations of
    at most ``depth``, which bounds the size of the broadcast plan. The assignment is independent
    of input partitioning: ties in length are broken by a hash of ``doc_id`` and ``start``.

    Every row, including duplicates, is assigned exactly once and keeps its other columns; any
    existing assignment is overwritten. Empty input gives an empty result. Lengths must be between
    1 and ``window``.
    """
    spark = pieces.sparkSession
    bucket_width = math.ceil(window / length_classes)
    capacity = window // bucket_width
    piece_struct = struct("*").alias("piece")
    numbered = pieces.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("piece_no"),
        "doc_id",
        "start",
        "length",
        piece_struct,
    )
    materialized = materialize(numbered, "pieces")

    length = col("length")
    size = when(
        length.between(1, window), least(ceil(length / bucket_width), lit(capacity))
    )
    bucketed = materialized.drop("piece").withColumn("size", size)
    counts = dict(bucketed.groupBy("size").count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length between 1 and {window}")
    histogram = np.array([counts.get(size, 0) for size in range(capacity + 1)])
    rank_ranges = create_small_df(
        spark,
        list(_assign_rank_ranges(plan_packing(histogram, depth))),
        _RANK_RANGE_SCHEMA,
    )

    sort_keys = [xxhash64("doc_id", "start"), col("length"), col("piece_no")]
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("size"), "position"
    )
    sequence_id = expr("first_sequence + (position - first_rank) div per_sequence")
    assignments = (
        with_group_position(bucketed, ["size"], sort_keys)
        .join(broadcast(rank_ranges), "size")
        .filter(
            (col("first_rank") <= col("position")) & (col("position") < col("end_rank"))
        )
        .withColumn("sequence_id", sequence_id)
        .withColumn("offset", F.sum("length").over(sequence_window) - length)
        .select("piece_no", "sequence_id", "offset")
    )
    joined = materialized.join(assignments.hint("shuffle_hash"), "piece_no")
    return joined.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed_pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``ids``, ``n_tokens`` and piece ``offsets``.

    A sequence whose length is a power of two forms its own batch shape and is not padded.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    n_tokens = col("n_tokens")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = when(n_tokens.bitwiseAND(n_tokens - 1) == 0, n_tokens).otherwise(
        window
    )
    padding = lit(pad_id.to_bytes(BYTES_PER_TOKEN_ID, "little"))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(ids, (padded_length * BYTES_PER_TOKEN_ID).cast("int"), padding).alias(
                "ids"
            ),
            "n_tokens",
            col("pieces.offset").alias("offsets"),
        )
    )


def _assign_rank_ranges(
    patterns: Sequence[PackingPattern],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield ``_RANK_RANGE_SCHEMA`` rows that map each size's ranks to the patterns' sequences."""
    next_rank, first_sequence = Counter(), 0
    for sizes, repeats in patterns:
        for size, per_sequence in Counter(sizes).items():
            first_rank = next_rank[size]
            next_rank[size] += per_sequence * repeats
            yield size, first_rank, next_rank[size], per_sequence, first_sequence
        first_sequence += repeats
