"""Helpers for reading corpus tables and joining per-document results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from spendcast.llm.joins import materialize_with_join_hint
from spendcast.sources.tables import read_table

# Ids may be null or duplicated, so the join key also includes a hash of the text.
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return read_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by an empty string."""
    return coalesce(text, lit(""))


def text_hash(text: Column | str = "text") -> Column:
    """Compute the ``text_hash`` column of ``DOCUMENT_KEY``."""
    return F.hash(text_or_empty(text))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``text_hash`` and ``text``, treating null text as empty."""
    doc_id = col("doc_id").cast("long")
    return docs.select(
        doc_id, text_hash().alias("text_hash"), text_or_empty().alias("text")
    )


def join_document_results(texts: DataFrame, results: DataFrame) -> DataFrame:
    """Null-safe left-join keyed texts to ``results``, which must be unique on ``DOCUMENT_KEY``."""
    condition = [
        col(f"texts.{name}").eqNullSafe(col(f"verdicts.{name}"))
        for name in DOCUMENT_KEY
    ]
    result_cols = [
        f"verdicts.{name}" for name in results.columns if name not in DOCUMENT_KEY
    ]
    joined = texts.alias("texts").join(results.alias("verdicts"), condition, "left")
    return joined.select("texts.*", *result_cols)


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``DOCUMENT_KEY``, preserving all columns."""
    keys = materialize_with_join_hint(
        rejected.select(*DOCUMENT_KEY).distinct(), "rejected-documents"
    )
    condition = [
        docs["doc_id"].eqNullSafe(keys["doc_id"]),
        text_hash(docs["text"]) == keys["text_hash"],
    ]
    return docs.join(keys, condition, "left_anti")
