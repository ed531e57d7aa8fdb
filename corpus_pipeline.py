"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. All
but the last preserve the input columns, including extra ones. Every stage processes the full text
and accepts an empty table. Null or empty text passes the filters, is never a duplicate and is
packed as just its end token. Rows with a null id are filtered by text but never deduplicated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from spendcast.llm.corpus import read_corpus_table
from spendcast.llm.decontamination import drop_contaminated
from spendcast.llm.minhash import drop_near_duplicates
from spendcast.llm.packing import pack_pieces
from spendcast.llm.secret_scan import redact_secrets
from spendcast.llm.tokens import tokenize_into_pieces
from spendcast.llm.toxicity import drop_toxic, fit_toxicity, is_held_out
from spendcast.session import build_session
from spendcast.sources.scratch import materialize, workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity model on the training labels and drop the documents it scores as toxic."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~is_held_out(col("doc_id"))
    )
    return drop_toxic(docs, fit_toxicity(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and deduplicate repeated rows."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different template values."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a redaction marker. No documents are dropped."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ``ids``, checksum and position in a sequence."""
    return pack_pieces(tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each intermediate result as Parquet."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus-pipeline") as scratch:
        for name, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
