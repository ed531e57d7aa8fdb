"""Tokenize documents and split the token ids into pieces that fit a context window."""

import json
import os
import sys
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tiktoken import Encoding
from tokenizers import Tokenizer

from spendcast.llm.corpus import text_or_empty
from spendcast.llm.tasks import map_rows

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Token ids are stored as little-endian uint32.
BYTES_PER_TOKEN_ID = 4

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_ID_LIST_TYPE = pa.large_list(pa.uint32())
_BYTES_PER_BATCH = 4 * 2**20
_MAX_WORD_LENGTH = 200
_SEPARATOR = "\0"
# The byte-level pre-tokenization regex, and the bytes that map to themselves in the vocabulary.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def tokenize_into_pieces(
    docs: DataFrame,
    window: int = 2048,
    end_id: int = 1,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into full windows plus a remainder.

    Returns ``doc_id``, ``start`` (the piece's token offset), ``length``, ``doc_tokens`` and the
    ``ids`` as bytes. ``tokenizer_file`` is a ``tokenizers`` JSON file that is broadcast to the
    executors. It defaults to the byte-level tokenizer in ``$TOKENIZER_DIR``.

    Null or empty text yields one piece containing only ``end_id``. Every row is treated as a
    document, regardless of its length or a null or duplicate id. Other columns are ignored.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE
    )
    # Each worker deserializes a broadcast once, so an encoder cached in it is reused across tasks.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"vocabulary": Path(path).read_text("utf-8")}
    )

    def tokenize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = TextEncoder(
                tokenizer_bc.value["vocabulary"]
            )
        for batch in _batch_by_bytes(rows):
            doc_ids, texts = zip(*batch)
            for doc_id, encoded in zip(
                doc_ids, tokenizer_bc.value["encoder"].encode(texts)
            ):
                ids = np.append(encoded, end_id).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    yield doc_id, start, len(piece), len(ids), piece.tobytes()

    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return map_rows(texts, tokenize_partition, _PIECE_SCHEMA)


class TextEncoder:
    """Tokenizer that encodes each distinct word in a batch once, when that gives identical ids.

    This is safe for plain byte-level BPE, which never merges across a space that follows a
    non-whitespace character. Other tokenizers fall back to encoding whole texts, which is slower.
    """

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_rank = _build_fast_encoding(json.loads(vocabulary))

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text, without adding special tokens."""
        if self._by_rank is None or not any(texts):
            return [
                np.array(self._tokenize(text.decode()), np.uint32) for text in texts
            ]
        content = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        word_offsets = np.sort(
            np.concatenate([text_offsets, _find_word_boundaries(content)])
        )
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        split_indices = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets[1:-1])
        ]
        return np.split(ids.values.to_numpy(), split_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in one call; long words and those with special tokens are encoded singly."""
        needs_fallback = pc.greater(pc.binary_length(words), _MAX_WORD_LENGTH)
        for special_token in self._by_rank.special_tokens_set:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(words, special_token)
            )
        regular_words = words.filter(pc.invert(needs_fallback)).to_numpy(
            zero_copy_only=False
        )
        ids = self._by_rank.encode_to_numpy(
            _SEPARATOR.join([*regular_words, ""]), allowed_special="all"
        )
        separator_indices = np.flatnonzero(ids == self._by_rank.max_token_value)
        offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
        regular_ids = pa.LargeListArray.from_arrays(
            offsets, np.delete(ids, separator_indices)
        )
        fallback_ids = pa.array(
            map(self._tokenize, words.filter(needs_fallback).to_pylist()), _ID_LIST_TYPE
        )
        return pa.concat_arrays([regular_ids, fallback_ids]).take(
            pc.sort_indices(pc.sort_indices(needs_fallback))
        )

    def _tokenize(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _batch_by_bytes(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Group (id, text) rows into batches of roughly ``_BYTES_PER_BATCH`` bytes."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sys.getsizeof(row[1])
        if batch_bytes >= _BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _find_word_boundaries(content: bytes) -> np.ndarray:
    """Return the offsets of spaces whose preceding UTF-8 character is definitely not whitespace."""
    byte_values = np.frombuffer(content, np.uint8)
    space_offsets = np.flatnonzero(byte_values[3:] == ord(" ")) + 3
    prev1, prev2, prev3 = (byte_values[space_offsets - lag] for lag in (1, 2, 3))
    # Non-ASCII whitespace always has the lead byte C2, E1, E2 or E3.
    return space_offsets[
        ((prev1 > 0x20) & (prev1 < 0x80))
        | (prev2 > 0xC2)
        | (prev3 == 0xE0)
        | (prev3 > 0xE3)
    ]


def _build_fast_encoding(config: dict) -> Encoding | None:
    """Convert a tokenizer config to an equivalent, much faster tiktoken encoding.

    Returns None unless it is a plain byte-level BPE whose token ids follow merge order.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level_bpe = (model["type"], pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    )
    if (
        not is_byte_level_bpe
        or config["normalizer"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    vocab = model["vocab"]
    merge_ids = [vocab["".join(merge).replace(" ", "")] for merge in model["merges"]]
    if merge_ids != list(range(256, 256 + len(merge_ids))):
        return None
    non_printable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    unicode_to_byte = dict(enumerate(non_printable_bytes, start=256))
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in vocab.items()
        if rank < 256 + len(merge_ids)
    }
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    special_tokens[_SEPARATOR] = len(vocab) + len(special_tokens)
    return Encoding(
        "words",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
