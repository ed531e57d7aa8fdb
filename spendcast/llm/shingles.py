"""Word shingles and their one-permutation MinHash signatures."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from spendcast.llm.corpus import text_or_empty
from spendcast.llm.tasks import Batches, map_batches

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


@dataclass(frozen=True)
class Banding:
    """LSH banding of a ``bands * rows`` bin signature. Sets that match in a band share a bucket."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float = 1e-6) -> "Banding":
        """Choose a banding whose false negative rate at ``similarity`` is at most ``miss_rate``."""
        rows = max((n for n in range(1, 7) if similarity**n >= 0.25), default=1)
        band_miss_rate = max(1 - similarity**rows, miss_rate)
        return cls(math.ceil(math.log(miss_rate) / math.log(band_miss_rate)), rows)


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return sorted 64-bit hashes of the distinct shingles of ``shingle_words`` words.

    A text with fewer words forms a single shingle. Words are split on ASCII whitespace, and only
    ASCII letters are lowercased.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - shingle_words + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(shingle_words, len(words))):
        shingles = shingles * _GOLDEN + word_hashes[offset : offset + n_shingles]
    sorted_hashes = np.sort(_mix_bits(shingles))
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )


def build_probe_order(n_bins: int) -> np.ndarray:
    """Return a fixed pseudorandom probe order for each bin, used to densify empty bins."""
    random_keys = _mix_bits(
        np.arange(1, n_bins * n_bins + 1, dtype=np.uint64) * _GOLDEN
    )
    return np.argsort(random_keys.reshape(n_bins, n_bins), axis=1)


def minhash_signature(shingles: np.ndarray, probe_order: np.ndarray) -> np.ndarray:
    """Return the minimum hash per bin of the hash range, given non-empty ``hash_shingles`` output.

    An empty bin takes the value of the first filled bin in its probe order. This optimal
    densification keeps the per-bin collision probability equal to the sets' Jaccard similarity.
    """
    n_bins = len(probe_order)
    bin_starts = np.searchsorted(
        shingles, np.arange(n_bins, dtype=np.uint64) * ((2**64 - 1) // n_bins)
    )
    is_filled = bin_starts < np.append(bin_starts[1:], len(shingles))
    probes = probe_order[~is_filled]
    bin_starts[~is_filled] = bin_starts[
        probes[np.arange(len(probes)), is_filled[probes].argmax(axis=1)]
    ]
    return shingles[bin_starts]


def sketch_documents(
    docs: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, shingle set ``digest`` and LSH ``buckets``."""

    def sketch_batches(batches: Batches) -> Batches:
        probe_order = build_probe_order(banding.bands * banding.rows)
        bin_salts = np.arange(len(probe_order), dtype=np.uint64) * _GOLDEN

        def compute_buckets(shingles: np.ndarray) -> np.ndarray:
            if not len(shingles):
                return np.empty(0, np.int64)
            salted_hashes = _mix_bits(
                minhash_signature(shingles, probe_order) + bin_salts
            )
            return salted_hashes.reshape(banding.bands, -1).sum(axis=1).view(np.int64)

        for batch in batches:
            shingle_sets = [
                hash_shingles(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": _hash_shingle_sets(shingle_sets),
                    "buckets": pa.array(
                        map(compute_buckets, shingle_sets), pa.list_(pa.int64())
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest string, buckets array<long>"
    return map_batches(_select_text_bytes(docs), sketch_batches, schema)


def build_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``doc_id``, full set of ``shingles`` and the set's ``digest``."""

    def hash_texts(batches: Batches) -> Batches:
        for batch in batches:
            shingle_sets = [
                hash_shingles(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            signed_hashes = pa.array(
                [shingles.view(np.int64) for shingles in shingle_sets],
                pa.list_(pa.int64()),
            )
            columns = {
                "doc_id": batch["doc_id"],
                "shingles": signed_hashes,
                "digest": _hash_shingle_sets(shingle_sets),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, shingles array<long>, digest string"
    return map_batches(_select_text_bytes(docs), hash_texts, schema)


def _hash_shingle_sets(shingle_sets: list[np.ndarray]) -> list[str]:
    return [xxh3_128_hexdigest(shingles.tobytes()) for shingles in shingle_sets]


def _select_text_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)
