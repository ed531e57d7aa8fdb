"""Tests for benchmark decontamination. The questions are synthetic."""

from spendcast.llm.decontamination import build_contamination_report, drop_contaminated
from tests.comparing import rows_of
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    make_random_text,
    uses_python_udf,
    table,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{0} walks {2} {3} to the market and meets {1} there. On the way home {0} walks {2} {3} again, "
    "while {1} rides a bicycle for {4} minutes. How far did {5} walk in total?"
)
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", 5, "km", 20, "Tom")
PASSAGE = make_random_text(1, 60)
SHORT = "name the capital of atlantis please"
BENCHMARK = [
    (1, BENCHMARK_QUESTION),
    (1, BENCHMARK_QUESTION),
    (2, PASSAGE),
    (3, SHORT),
    (4, "yes or no"),
    (5, None),
    (6, ""),
]
BENCHMARK += [(7, " ".join(map(str, range(30)))), (None, make_random_text(2, 20))]

# Each case is (text, ID of the leaked benchmark item, whether the item was reparameterized).
CONTAMINATED_CASES = [
    (BENCHMARK_QUESTION, 1, False),
    (BENCHMARK_QUESTION.upper().replace(" ", ",\n"), 1, False),
    (BENCHMARK_QUESTION.title(), 1, False),
    (
        QUESTION_TEMPLATE.format("Élodie", "Kofi", "12.5", "miles", "forty", "Élodie"),
        1,
        True,
    ),
    (f"{make_random_text(3, 40_000)} {PASSAGE}", 2, False),
    (replace_random_words(PASSAGE, 2, 1), 2, False),
    (" ".join(PASSAGE.split()[20:33]), 2, False),
    (f"{make_random_text(4)}. Name the capital of Atlantis, please!", 3, False),
    (make_random_text(2, 20), None, False),
]
CLEAN_TEXTS = [
    None,
    "",
    make_random_text(5),
    "yes or no",
    " ".join(PASSAGE.split()[20:32]),
    " ".join(map(str, range(100, 130))),
    QUESTION_TEMPLATE.format("Bob", "Eve", 7, "miles", 30, "Sam"),
    QUESTION_TEMPLATE.format("Bob", "Bob", 7, "miles", 30, "Bob"),
]


def test_flags_contaminated_documents_but_not_near_misses(spark):
    rows = [
        *enumerate(text for text, *_ in CONTAMINATED_CASES),
        *enumerate(CLEAN_TEXTS, start=100),
    ]
    report = build_contamination_report(
        make_documents(spark, rows), table(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    assert not uses_python_udf(report)
    assert rows_of(
        report, "doc_id", "contaminated", "n_items", "item_id", "reparameterized"
    ) == [
        *(
            (doc_id, True, 1, *expected)
            for doc_id, (_, *expected) in enumerate(CONTAMINATED_CASES)
        ),
        *(
            (doc_id, False, 0, None, False)
            for doc_id, _ in enumerate(CLEAN_TEXTS, start=100)
        ),
    ]


def test_rows_with_null_or_duplicate_ids_are_filtered_by_text(spark):
    docs = make_documents(
        spark,
        [
            (1, BENCHMARK_QUESTION),
            (1, BENCHMARK_QUESTION),
            (1, "clean"),
            (None, BENCHMARK_QUESTION),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(docs, table(spark, BENCHMARK, BENCHMARK_SCHEMA))
    assert clean_df.columns == docs.columns
    assert rows_of(clean_df, "doc_id", "text") == [(None, None), (1, "clean")]


def test_empty_tables(spark):
    assert (
        rows_of(
            build_contamination_report(
                make_documents(spark, []), table(spark, BENCHMARK, BENCHMARK_SCHEMA)
            )
        )
        == []
    )
    report = build_contamination_report(
        make_documents(spark, [(1, BENCHMARK_QUESTION)]),
        table(spark, [], BENCHMARK_SCHEMA),
    )
    assert rows_of(report, "contaminated") == [(False,)]
