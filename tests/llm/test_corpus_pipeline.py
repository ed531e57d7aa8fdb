"""End-to-end tests of the five-stage pipeline. The toxic text and the credential are synthetic."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spendcast.llm.tokens import DEFAULT_TOKENIZER_FILE
from tests.comparing import rows_of
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    make_random_text,
    table,
)

pytestmark = pytest.mark.slow

BENCHMARK_TEXT = make_random_text(0, 30)


def run_pipeline(spark, data_dir, rows):
    tables = {
        "documents": make_documents(spark, rows),
        "labels": table(spark, [(1, 0), (None, None)], "doc_id long, toxic int"),
        "benchmark": table(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return rows_of(corpus_pipeline.run(spark, str(data_dir)), "doc_id", "start", "ids")


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = {
        None: make_random_text(1),
        1: make_random_text(2, 20_000),
        2: make_random_text(3, 300),
        3: None,
        4: "",
        5: "",
    }
    rows = [
        *clean.items(),
        (2, clean[2]),
        (6, replace_random_words(clean[2], 2, 1)),
        (7, "You stupid idiot!"),
    ]
    rows += [
        (8, f"{make_random_text(4)} {BENCHMARK_TEXT}"),
        (9, f"{make_random_text(5)} password=hunter22 {make_random_text(6)}"),
    ]
    token_ids_by_doc = {}
    for doc_id, _, ids in run_pipeline(spark, tmp_path, rows):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(ids, "<u4").tolist()
        )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == {
        **{doc_id: text or "" for doc_id, text in clean.items()},
        9: f"{make_random_text(5)} password=[SECRET] {make_random_text(6)}",
    }


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == []
