"""Synthetic text and DataFrames for testing the training-data operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """size digest key row spans names score kept text_hash n_rows position words start ids
bucket component_id toxic count""".split()


def make_random_text(seed: int, num_words: int = 100) -> str:
    rng = random.Random(seed)
    word_chars = (
        rng.choices("hijklmnopqrstu", k=rng.randint(4, 8)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_chars))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new random words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = make_random_text(rng.getrandbits(32), 1)
    return " ".join(words)


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a three-partition DataFrame from tuples, adding columns to test name collisions."""
    columns = [field.split()[0] for field in schema.split(", ")]
    df = make_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], schema
    ).repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES if name not in columns}
    )


def make_documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def find_connected_components(node_ids, edges) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    labels, edges = {node: node for node in node_ids}, list(edges)
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
