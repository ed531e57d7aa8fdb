"""Queries that run each operator on a full corpus table. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from spendcast.llm.chat import build_prefix_target_examples
from spendcast.llm.corpus import read_corpus_table
from spendcast.llm.decontamination import build_contamination_report
from spendcast.llm.embedding_dedup import find_embedding_duplicates
from spendcast.llm.license_scan import scan_licenses
from spendcast.llm.minhash import find_near_duplicates
from spendcast.llm.packing import pack_pieces
from spendcast.llm.secret_scan import BASE_RULES, find_secrets
from spendcast.llm.substring_dedup import remove_repeated_passages
from spendcast.llm.tokens import tokenize_into_pieces
from spendcast.llm.toxicity import (
    DEFAULT_THRESHOLD,
    fit_toxicity,
    is_held_out,
    score_toxicity,
)
from spendcast.llm.warc import WebArchive
from spendcast.sources.scratch import new_scratch_path


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches and group, at cosine similarity >= 0.93 within its label."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences, with a checksum."""
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, data_dir, "documents"), window=2048, end_id=1
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"), 2048
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with changed values."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one training example per assistant turn."""
    return build_prefix_target_examples(
        read_corpus_table(spark, data_dir, "conversations")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with passages that occur earlier in the corpus removed."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then look each one up in the index and read its record back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive = WebArchive(new_scratch_path(spark, "pages"))
    archive.write(pages, min_revisit_bytes=0)
    records = archive.read(archive.find(pages), payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third of the labels.

    No seed insults are supplied, so held-out scores reflect only what the training labels provide.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(col("doc_id"))
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_toxicity(docs, train_labels, known_insults=())
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_clauses"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licenses that each document consists of or contains."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digests of base-rule secrets, plus all spans as a string.

    ``base_sha256`` hashes the spans of the full matches, and ``value_sha256`` the spans of the
    secret values within them.
    """

    def format_spans(spans: Column, start_field: str = "start") -> Column:
        sorted_spans = sort_array(
            transform(spans, lambda s: s.withField("start", s[start_field]))
        )
        entries = transform(
            sorted_spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span["rule"] < len(BASE_RULES))
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        sha2(format_spans(base_spans, "value_start"), 256).alias("value_sha256"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% Jaccard similarity of 3-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, shingle_words=3, similarity=0.85).drop("n_rows")
