"""Tests for tokenization and sequence packing: exact round trips and least-squares optimality."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendcast.llm.packing import assemble_sequences, pack_pieces
from spendcast.llm.packing_plan import (
    iter_exact_fit_combinations,
    plan_packing,
    solve_repeats,
)
from spendcast.llm.tokens import (
    DEFAULT_TOKENIZER_FILE,
    TextEncoder,
    tokenize_into_pieces,
)
from tests.comparing import rows_of
from tests.llm.corpora import make_documents, make_random_text, table

SEGMENT_SCHEMA = "doc_id long, start long, length long"
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\u2028",
    "\u3000",
    "\x85",
    "\0",
    "z" * 300,
]
TEXT_FRAGMENTS += ["'s", "'", "a", "The", "é", "語", "😀", "12", ".", "<|endoftext|>"]
DETERMINISTIC_SETTINGS = settings(deadline=None, derandomize=True, database=None)


def read_vocabulary(name=DEFAULT_TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    encoder = TextEncoder(read_vocabulary(name))
    tokenizer = Tokenizer.from_str(read_vocabulary(name))

    fragments = st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.text(st.characters(codec="utf-8")),
        max_size=25,
    )

    @given(
        st.lists(
            fragments.map("".join) | fragments.map(" ".join), min_size=1, max_size=4
        )
    )
    @settings(DETERMINISTIC_SETTINGS, max_examples=300)
    def check_token_ids_match(texts):
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        encoded = encoder.encode([text.encode() for text in texts])
        assert [ids.tolist() for ids in encoded] == [
            encoding.ids for encoding in expected
        ]

    check_token_ids_match()


@given(st.lists(st.integers(0, 10**12) | st.integers(0, 3), min_size=1, max_size=40))
@DETERMINISTIC_SETTINGS
def test_plan_places_every_piece_exactly_once(counts):
    placed_counts = Counter()
    for sizes, repeats in plan_packing(np.array([0, *counts])):
        assert sum(sizes) <= len(counts) and repeats > 0
        for size in sizes:
            placed_counts[size] += repeats
    assert [placed_counts[size] for size in range(1, len(counts) + 1)] == counts


def test_solve_repeats_finds_the_nonnegative_least_squares_optimum():
    histogram = np.array(
        [0, *np.random.default_rng(1).integers(0, 1000, 48) * np.arange(48)]
    )
    padded_patterns = np.array(
        [(*sizes, 0, 0)[:3] for sizes in iter_exact_fit_combinations(histogram, 3)]
    )
    design_matrix = np.array(
        [np.bincount(sizes, minlength=49)[1:] for sizes in padded_patterns]
    ).T
    repeats = solve_repeats(padded_patterns, histogram)
    neg_gradient = design_matrix.T @ (histogram[1:] - design_matrix @ repeats)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-3
        and abs(neg_gradient[repeats > 0]).max() < 1e-3
    )


def test_least_squares_beats_greedy_longest_first_packing():
    histogram = 300 * np.bincount(
        [51, 26, 23] * 2 + [27, 27, 46, 34, 33, 33], minlength=101
    )
    assert sum(pattern.repeats for pattern in plan_packing(histogram)) == 1200


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [make_random_text(seed, seed % 90) for seed in range(300)] + [
        None,
        "tie",
        "tie",
        make_random_text(1, 30_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7])]
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents(spark, rows), window=200), window=200
    ).cache()
    assembled = rows_of(assemble_sequences(packed_df, window=200))
    sequences = {
        sequence_id: (unpack_token_ids(ids), *rest)
        for sequence_id, ids, *rest in assembled
    }

    restored = defaultdict(dict)
    token_counts = Counter()
    columns = ["sequence_id", "offset", "length", "doc_id", "start"]
    for sequence_id, offset, length, doc_id, start in rows_of(packed_df, *columns):
        assert (
            offset == token_counts[sequence_id] and offset in sequences[sequence_id][2]
        )
        token_counts[sequence_id] += length
        restored[doc_id][start] = sequences[sequence_id][0][offset : offset + length]
    packed_df.unpersist()

    tokenizer = Tokenizer.from_str(read_vocabulary())
    expected = [
        (i, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for i, text in rows
    ]
    for doc_id, ids in expected:
        assert [
            token_id
            for _, piece in sorted(restored[doc_id].items())
            for token_id in piece
        ] == [*ids, 1]
    assert (
        token_counts.total()
        == sum(len(ids) + 1 for _, ids in expected)
        > 0.98 * 200 * len(sequences)
    )
    for sequence_id, (ids, n_tokens, _) in sequences.items():
        assert n_tokens == token_counts[sequence_id] and not any(ids[n_tokens:])
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 200)


def test_packing_is_independent_of_partitioning_and_preserves_columns(spark):
    pieces = table(
        spark, [(doc_id, 0, 100 + doc_id % 3) for doc_id in range(200)], SEGMENT_SCHEMA
    )
    packed_df = pack_pieces(pieces)
    assert packed_df.columns == [*pieces.columns, "sequence_id", "offset"]
    assert rows_of(packed_df) == rows_of(pack_pieces(packed_df.repartition(5)))


def test_empty_input_returns_no_pieces(spark):
    assert rows_of(pack_pieces(tokenize_into_pieces(make_documents(spark, [])))) == []


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(
                spark,
                [(1, 0, None), (2, 0, 0), (3, 0, 2049), (4, 0, 5)],
                SEGMENT_SCHEMA,
            )
        )
