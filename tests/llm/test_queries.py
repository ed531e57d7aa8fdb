"""Tests for the built-in queries' digest columns, checked against plain Python on a generated corpus."""

import os
import re
import zlib
from base64 import b32encode
from hashlib import sha1, sha256

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from spendcast.llm import queries
from spendcast.llm.secret_scan import BASE_RULES
from spendcast.llm.tokens import DEFAULT_TOKENIZER_FILE
from tests.comparing import rows_of


def read_column_by_id(data_dir, table_name, id_column, value_column):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(
            zip(
                arrow_table[id_column].to_pylist(),
                arrow_table[value_column].to_pylist(),
            )
        )
    )


def test_packing_manifest_checksums_cover_every_token(spark, sample_shop):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in read_column_by_id(
        sample_shop, "documents", "doc_id", "text"
    ).items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    manifest = rows_of(queries.packing_manifest(spark, sample_shop))
    assert [row[:5] for row in manifest] == expected
    assert max(offset + length for _, _, length, *_, offset in manifest) == 2048


def test_archived_page_digests_match_payloads(spark, sample_shop):
    pages = read_column_by_id(sample_shop, "pages", "page_id", "html")
    payloads = {page_id: html.encode() for page_id, html in pages.items()}
    assert rows_of(queries.archived_pages(spark, sample_shop)) == [
        (
            page_id,
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            "response",
            None,
        )
        for page_id, payload in payloads.items()
    ]


def test_secret_findings_counts_and_digests_match_base_rules(spark, larger_shop):
    expected = []
    for doc_id, text in read_column_by_id(
        larger_shop, "documents", "doc_id", "text"
    ).items():
        spans = sorted(
            (match.start(), rule_index, f"{rule.kind}:{match.start()}:{match.end()}")
            for rule_index, rule in enumerate(BASE_RULES)
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match[rule.group]) >= rule.min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans)
            for rule_index in range(len(BASE_RULES))
        ]
        serialized_spans = ",".join(span[2] for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(serialized_spans for *_, serialized_spans in expected)
    assert (
        rows_of(queries.secret_findings(spark, larger_shop).drop("value_sha256"))
        == expected
    )


def test_one_chat_example_per_assistant_turn(spark, sample_shop):
    roles = pq.read_table(f"{sample_shop}/conversations.parquet")["role"].to_pylist()
    assert queries.chat_examples(spark, sample_shop).count() == roles.count("assistant")
