"""Tests for content-defined chunking and substring deduplication."""

import random
from itertools import compress, pairwise

import numpy as np
import pytest

from spendcast.llm.substring_dedup import (
    ChunkingConfig,
    gear_hashes,
    remove_repeated_passages,
)
from tests.comparing import rows_of
from tests.llm.corpora import make_documents, make_random_text

TEXT_WITHOUT_SPACES = "".join(
    map(chr, random.Random(1).choices(range(0x4E00, 0x9FFF), k=5000))
)


def split_into_chunks(text):
    return [text[start:end] for start, end in pairwise(ChunkingConfig().cuts(text)[0])]


def stretches(text, chunking=ChunkingConfig()):
    return {text[start:end] for start, end in chunking.stretches(text)}


def test_gear_hashes_match_sequential_rolling_hash():
    code_points = np.array([ord(char) for char in make_random_text(1)])
    rolling_hash = 0
    expected = []
    for code_point in code_points:
        rolling_hash = (
            (rolling_hash << 1) + int(gear_hashes(np.array([code_point]))[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(code_points).tolist() == expected


@pytest.mark.parametrize(
    "text", [make_random_text(1, 1000), TEXT_WITHOUT_SPACES], ids=["words", "no spaces"]
)
def test_insertions_change_only_nearby_chunks(text):
    before = split_into_chunks(text)
    after = split_into_chunks(f"ab{text[:2500]}inserted{text[2500:]}")
    assert "".join(before) == text and all(
        0 < len(chunk.split()) <= 10 for chunk in before
    )
    assert 24 <= len(text) / len(before) <= 48
    assert len(set(before) - set(after)) <= 0.05 * len(before)


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(longest=2, min_words=5)]
)
@pytest.mark.parametrize(
    ("letters", "longest_word"), [("a", 1), ("abcdefgh", 1), ("aé字😀", 30)]
)
def test_passage_of_guaranteed_match_length_is_detected_in_any_context(
    chunking, letters, longest_word
):
    rng = random.Random(0)

    def make_words(count):
        lengths = (rng.randint(1, longest_word) for _ in range(count))
        return ["".join(rng.choices(letters, k=length)) for length in lengths]

    def add_random_context(passage):
        return " ".join(
            [*make_words(rng.randint(0, 15)), *passage, *make_words(rng.randint(0, 15))]
        )

    assert ChunkingConfig().certain_words == 51
    for _ in range(500):
        passage = make_words(chunking.certain_words)
        assert stretches(add_random_context(passage), chunking) & stretches(
            add_random_context(passage), chunking
        )


def test_new_combination_of_seen_phrases_is_not_a_duplicate():
    words = make_random_text(1, 300).split()
    phrases = (" ".join(words[start : start + 22]) for start in range(len(words)))
    earlier_texts = [
        f"{make_random_text(n + 10)} {phrase} {make_random_text(n + 1000)}"
        for n, phrase in enumerate(phrases)
    ]
    known_chunks = {
        chunk for text in earlier_texts for chunk in split_into_chunks(text)
    }
    assert known_chunks.issuperset(split_into_chunks(" ".join(words))[2:-2])
    assert stretches(" ".join(words)).isdisjoint(
        set().union(*map(stretches, earlier_texts))
    )


@pytest.mark.parametrize(
    ("within_documents", "own_repeats"), [(False, []), (True, [41, 44])]
)
def test_removal_matches_sequential_reference(spark, within_documents, own_repeats):
    passage = make_random_text(0, 51)
    footer = make_random_text(-1, 10)
    long_text = make_random_text(-2, 30_000)
    texts = [
        f"{make_random_text(n + 10, n)} {passage} 😀 {make_random_text(n + 100)}\n{footer}"
        for n in range(40)
    ]
    texts += [
        make_random_text(-3),
        f"{make_random_text(-4)} {make_random_text(-4)}",
        long_text,
        long_text,
        "x " * 500,
        "",
        None,
    ]
    seen, expected = set(), []
    for text in (text or "" for text in texts):
        keep_mask = np.ones(len(text), bool)
        for start, end in ChunkingConfig().stretches(text):
            keep_mask[start:end] &= text[start:end] not in seen
            if within_documents:
                seen.add(text[start:end])
        seen |= stretches(text)
        expected.append("".join(compress(text, keep_mask)))

    same_id_text = make_random_text(-5)
    rows = [
        (None, long_text),
        *enumerate(texts),
        (46, None),
        (47, same_id_text),
        (47, same_id_text),
    ]
    cleaned = remove_repeated_passages(
        make_documents(spark, rows), within_documents=within_documents
    )
    actual = rows_of(cleaned, "doc_id", "text", "removed_chars", "has_repeats")
    assert [text for _, text, *_ in actual] == [
        long_text,
        *expected,
        "",
        same_id_text,
        same_id_text,
    ]
    assert [len(text) + removed for _, text, removed, _ in actual] == [
        len(t or "") for _, t in rows
    ]
    flagged_ids = [doc_id for doc_id, *_, has_repeats in actual if has_repeats]
    assert flagged_ids == sorted([*range(1, 40), 43, *own_repeats])
    assert all(text.endswith(footer) and passage not in text for text in expected[1:40])
    assert expected[43] == ""


def test_config_rejects_zero_word_chunks():
    with pytest.raises(ValueError, match="at least one word"):
        ChunkingConfig(longest=0)


def test_empty_input_returns_no_rows(spark):
    assert rows_of(remove_repeated_passages(make_documents(spark, []))) == []
