"""Tests for MinHash near-duplicate detection, checked against brute-force Jaccard similarity."""

from itertools import combinations

import numpy as np
import pytest

from spendcast.llm import joins
from spendcast.llm.minhash import drop_near_duplicates, find_near_duplicates
from spendcast.llm.shingles import (
    Banding,
    build_probe_order,
    hash_shingles,
    minhash_signature,
)
from tests.comparing import rows_of
from tests.llm.corpora import (
    find_connected_components,
    make_documents,
    replace_random_words,
    make_random_text,
)


def reference_shingles(text, size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return {tuple(words[start : start + size]) for start in starts}


@pytest.mark.parametrize(
    "min_hot_rows", [joins.MIN_HOT_ROWS, 10], ids=["plain", "salted"]
)
def test_duplicate_groups_match_brute_force(spark, monkeypatch, min_hot_rows):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", min_hot_rows)
    original = make_random_text(1, 200)
    long_text = make_random_text(2, 30_000)
    variants = [replace_random_words(original, seed % 12, seed) for seed in range(70)]
    # These are similar enough to the original to share its LSH buckets, but match only each other.
    near_misses = [replace_random_words(original, 7, seed) for seed in range(100, 112)]
    near_misses += [
        replace_random_words(text, 1, seed)
        for seed, text in enumerate(near_misses, start=150)
    ]
    chain = [
        " ".join(make_random_text(3, 400).split()[start : start + 100])
        for start in range(0, 120, 6)
    ]
    at_threshold = [
        " ".join(make_random_text(4).split()[:n_words]) for n_words in (22, 19)
    ]
    below_threshold = [
        " ".join(make_random_text(5).split()[:n_words]) for n_words in (21, 18)
    ]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE\n",
        "one two",
        "É a b",
        "é a b",
        "a\xa0b",
        "a b",
    ]
    texts = [
        *variants,
        *near_misses,
        *chain,
        *at_threshold,
        *below_threshold,
        *edge_cases,
        long_text,
        f"{long_text} end",
    ]
    texts = dict(enumerate(texts, start=-3))

    shingles = {doc_id: reference_shingles(text, 3) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])
    ]
    rows = [*texts.items(), (5, texts[5]), (5, "shorter"), (None, original)]
    result_df = find_near_duplicates(
        make_documents(spark, rows), 3, 0.85, block_shingles=5000
    )
    assert rows_of(result_df) == [
        (doc_id, len(shingles[doc_id]), group, group == doc_id, 3 if doc_id == 5 else 1)
        for doc_id, group in find_connected_components(shingles, edges).items()
    ]


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = make_random_text(1, 300)
    other_text = make_random_text(2)
    rows = [
        (3, text),
        (2, replace_random_words(text, 2, 1)),
        (4, other_text),
        (4, other_text),
        (None, text),
        (5, None),
    ]
    docs = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, 2, 4, 5)
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(find_near_duplicates(make_documents(spark, []))) == []


@pytest.mark.parametrize("size", [6, 60, 600])
def test_signatures_estimate_jaccard_similarity_even_with_mostly_empty_bins(size):
    probes, match_rates = build_probe_order(180), []
    for seed in range(200):
        words = [f"{seed}-{i}".encode() for i in range(size)]
        subsets = words[: 2 * size // 3], words[size // 3 :]
        first, second = (
            minhash_signature(hash_shingles(b" ".join(subset), 1), probes)
            for subset in subsets
        )
        match_rates.append(np.mean(first == second))
    assert np.mean(match_rates) == pytest.approx(1 / 3, abs=0.02)


@pytest.mark.parametrize("similarity", [0.1, 0.5, 0.8, 0.85, 1.0])
def test_banding_false_negative_rate_is_at_most_one_in_a_million(similarity):
    banding = Banding.for_similarity(similarity)
    assert (1 - similarity**banding.rows) ** banding.bands <= 1e-6
