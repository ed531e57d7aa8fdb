"""Substring deduplication of a corpus using content-defined chunking.

A gear rolling hash over the last 16 characters determines chunk boundaries. No boundary depends on
the previous one, so a passage is chunked the same way at any offset, and an insertion only affects
nearby chunks. Nearly every short phrase recurs in a large corpus, so each chunk is hashed as a
segment: the chunk plus enough following chunks to reach a minimum word count. A segment is kept in
the first document that contains it and removed from later ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import shake_128

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lag,
    lit,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest

from spendcast.llm.corpus import DOCUMENT_KEY, select_keyed_texts, join_document_results
from spendcast.llm.joins import join_groups, materialize_with_join_hint
from spendcast.llm.spans import replace_spans
from spendcast.llm.tasks import map_rows
from spendcast.sources.scratch import materialize, workspace

_GEAR_TABLE = np.frombuffer(shake_128(b"gear").digest(512), "<u2")
_HASH_WINDOW_CHARS = 16
# Approximate word length assumed for text without whitespace.
_CHARS_PER_WORD = 6
_SEGMENT_SCHEMA = (
    "doc_id long, text_hash int, start int, length int, digest long, seen_above boolean"
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Maximum chunk size (``longest``) and minimum segment size (``min_words``), in words."""

    longest: int = 10
    min_words: int = 24

    def __post_init__(self) -> None:
        if min(self.longest, self.min_words) < 1:
            raise ValueError("A chunk and a stretch need at least one word each")

    @property
    def certain_words(self) -> int:
        """Passage length, in words, that guarantees a segment independent of the surrounding text.

        The margin is needed because the first hashes depend on the preceding text, the last word
        may end differently, and a partial chunk is lost at each end.
        """
        return self.min_words + _HASH_WINDOW_CHARS // 2 + 1 + 2 * (self.longest - 1)

    def cuts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunk boundaries of ``text`` as code point offsets and word offsets.

        In each sliding window of ``longest`` word ends, the one with the lowest hash is a boundary.
        """
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")[:-1]
        hashes = gear_hashes(code_points)
        word_ends = _find_word_boundaries(code_points, hashes)
        is_boundary = np.zeros(len(word_ends) + 2, bool)
        is_boundary[0] = is_boundary[-1] = True
        if len(word_ends) >= self.longest:
            min_indices = sliding_window_view(hashes[word_ends], self.longest).argmin(
                axis=1
            )
            is_boundary[np.arange(1, len(min_indices) + 1) + min_indices] = True
        return np.concatenate([[0], word_ends + 1, [len(text)]])[
            is_boundary
        ], np.flatnonzero(is_boundary)

    def stretches(self, text: str) -> list[tuple[int, int]]:
        """Return (start, end) of the shortest segment from each boundary, plus one ending ``text``."""
        char_offsets, word_offsets = self.cuts(text)
        end_indices = np.searchsorted(word_offsets, word_offsets + self.min_words)
        segments = list(
            zip(
                char_offsets.tolist(),
                char_offsets[end_indices[end_indices < len(word_offsets)]].tolist(),
            )
        )
        if segments and segments[-1][1] < len(text):
            segments.append((segments[-1][0], len(text)))
        return segments


DEFAULT_CHUNKING = ChunkingConfig()


def gear_hashes(code_points: np.ndarray) -> np.ndarray:
    """Compute the 16-bit ``hash = (hash << 1) + gear[character]`` at every position, vectorized."""
    hashes = _GEAR_TABLE[code_points & 0xFF]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def compute_segment_digests(
    docs: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Return the ``start``, ``length`` and ``digest`` of each segment.

    ``seen_above`` flags segments that already occurred earlier in the same document.
    """

    def hash_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text in rows:
            seen = set()
            for start, end in chunking.stretches(text):
                digest = xxh3_64_intdigest(text[start:end].encode()) - 2**63
                yield doc_id, text_hash, start, end - start, digest, digest in seen
                seen.add(digest)

    return map_rows(select_keyed_texts(docs), hash_segments, _SEGMENT_SCHEMA)


def find_repeated_spans(
    docs: DataFrame,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
    within_documents: bool = False,
) -> DataFrame:
    """Return ``start`` and ``end`` of each run of segments found in a document with a smaller id.

    With ``within_documents``, segments that occur earlier in the same document are included too.
    """
    with workspace(docs.sparkSession, "repeated-spans") as scratch:
        digests = compute_segment_digests(docs.filter("doc_id IS NOT NULL"), chunking)
        segments = scratch.store(digests, "stretches")
        owners = (
            segments.groupBy("digest")
            .agg(F.min("doc_id").alias("owner"), count("*").alias("size"))
            .filter(col("size") > 1)
        )
        shared_segments = join_groups(
            segments, scratch.store(owners, "owners"), "digest", "doc_id"
        )
        is_intra_doc_duplicate = col("seen_above") & lit(within_documents)
        duplicates = shared_segments.filter(
            (col("doc_id") != col("owner")) | is_intra_doc_duplicate
        )

        end = col("start") + col("length")
        doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "length")
        merged_spans = (
            duplicates.withColumn(
                "opens_run", col("start") > lag(end, 1, -1).over(doc_window)
            )
            .withColumn("run", count_if("opens_run").over(doc_window))
            .groupBy(*DOCUMENT_KEY, "run")
            .agg(F.min("start").alias("start"), F.max(end).alias("end"))
        )
        return materialize(merged_spans.drop("run"), "repeated-spans")


def remove_repeated_passages(
    docs: DataFrame,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
    within_documents: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``has_repeats``, ``removed_chars``, ``spans`` and the deduplicated ``text``.

    By default, an exact duplicate of a passage in an earlier document is always detected if it has
    over 50 words, and never if it has fewer than 24. A chunk or two may remain at either end.
    Duplicates within a single document are kept unless ``within_documents`` is set.

    There is one output row per input row. Null text is returned as an empty string. Rows with a
    null id cannot be ordered and are left intact. Rows that share an id are not deduplicated
    against each other. Texts are never truncated, and other columns are ignored.
    """
    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    repeated_spans = find_repeated_spans(docs, chunking, within_documents)
    spans_by_doc = repeated_spans.groupBy(*DOCUMENT_KEY).agg(sorted_spans)
    spans = coalesce("spans", array())
    removed_chars = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return join_document_results(
        select_keyed_texts(docs), materialize_with_join_hint(spans_by_doc, "spans")
    ).select(
        "doc_id",
        col("spans").isNotNull().alias("has_repeats"),
        removed_chars.cast("long").alias("removed_chars"),
        spans.alias("spans"),
        replace_spans(col("text"), spans, "").alias("text"),
    )


def _find_word_boundaries(code_points: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the offset of the first whitespace character after each word.

    In long runs without whitespace, positions with a high hash also count as word boundaries.
    Chunk boundaries favor low hashes, so a long word in ordinary text is rarely split.
    """
    is_space = code_points <= ord(" ")
    space_counts = np.cumsum(is_space, dtype=np.int32)
    lookback = _HASH_WINDOW_CHARS
    is_high_hash = hashes[lookback:] >= 2**16 - 2**16 // _CHARS_PER_WORD
    is_word_end = np.zeros(len(code_points), bool)
    is_word_end[1:] = is_space[1:] & ~is_space[:-1]
    is_word_end[lookback:] |= (
        space_counts[lookback:] == space_counts[:-lookback]
    ) & is_high_hash
    return np.flatnonzero(is_word_end)
