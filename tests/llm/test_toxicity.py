"""Tests for grammar-based clause scoring and toxicity model fitting. The toxic sentences are synthetic."""

import pytest
from pyspark.sql import functions as F

from spendcast.llm.clause_grammar import ClauseScorer
from spendcast.llm.corpus import read_corpus_table
from spendcast.llm.queries import toxicity_scores
from spendcast.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.comparing import rows_of
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    make_random_text,
    table,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "scores"),
    [
        ("You are an idiot.", [1.0]),
        ("What an IDIOT you are", [1.0]),
        ("Some idiot parked here.", [0.5]),
        ("You are not an idiot.", [0.05]),
        ("You aren’t stupid but you are a moron", [0.05, 1.0]),
        ("The caller said you are an idiot.", [0.15]),
        ('The note read "Go away. You idiot." You moron!', [1.15]),
        ("I will kill you.", [2.0]),
        ("I will never hurt you.", [0.1]),
        ("You should kill the process.", []),
        ("Not now. You stupid idiot.", [2.0]),
        ("You zorblings", [0.8]),
        ("You are an idiom.", []),
    ],
)
def test_clauses_are_scored_by_their_grammar(text, scores):
    scorer = ClauseScorer({**ToxicityModel().insults, "zorb*": 0.4, "zorbl*": 0.8})
    assert scorer.read(text)[1] == pytest.approx(scores)


def test_fit_learns_insults_but_not_benign_words_from_near_duplicates(spark):
    insult_forms = [f"zorb{suffix}" for suffix in "abcdefghij"]
    duplicated_text = f"{make_random_text(0, 200)} garden zorba"
    toxic = [
        f"{make_random_text(n, 60)} {insult_forms[n % 10]} {insult_forms[n % 7]}"
        for n in range(1, 31)
    ]
    toxic += [replace_random_words(duplicated_text, 2, n) for n in range(60)]
    clean = [make_random_text(n, 60) for n in range(100, 400)] + [None, ""]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic) + len(clean))]
    labels += [(0, 0), (95, None), (None, 1), (9999, 1)]
    docs = make_documents(spark, [*enumerate(toxic + clean), *[(0, toxic[0])] * 50])
    model = fit_toxicity(docs, table(spark, labels, LABEL_SCHEMA))

    assert set(model.insults) - set(ToxicityModel().insults) <= {"zorb*", *insult_forms}
    unseen_rows = [
        (1, f"{make_random_text(900, 60)} zorbx zorby"),
        (2, duplicated_text.removesuffix("zorba")),
    ]
    scores = score_toxicity(make_documents(spark, unseen_rows), model)
    assert rows_of(scores.select("doc_id", F.round("score"))) == [(1, 1.0), (2, 0.0)]


def test_edge_case_rows_are_filtered_by_their_full_text(spark):
    toxic_text = "You are an idiot. "
    rows = [
        (1, None),
        (2, ""),
        (3, toxic_text),
        (3, toxic_text),
        (3, "fine"),
        (None, toxic_text),
        (None, "fine"),
    ]
    docs = make_documents(
        spark, [*rows, (4, f"{make_random_text(1, 40_000)}. {toxic_text * 40}")]
    )
    clean_df = drop_toxic(docs, ToxicityModel())
    assert clean_df.columns == docs.columns
    assert rows_of(clean_df, "doc_id", "text") == [
        (None, "fine"),
        (1, None),
        (2, ""),
        (3, "fine"),
    ]


def test_empty_input_returns_default_model_and_no_scores(spark):
    model = fit_toxicity(make_documents(spark, []), table(spark, [], LABEL_SCHEMA))
    assert model == ToxicityModel()
    assert rows_of(score_toxicity(make_documents(spark, []), model)) == []


def test_known_insults_override_the_default_lexicon(spark):
    model = fit_toxicity(
        make_documents(spark, []),
        table(spark, [], LABEL_SCHEMA),
        known_insults=["zorb*"],
    )
    scores = score_toxicity(
        make_documents(spark, [(1, "You zorbling."), (2, "You idiot.")]), model
    )
    assert rows_of(scores, "doc_id", "n_clauses") == [(1, 1), (2, 0)]


def test_held_out_accuracy(spark, larger_shop):
    labels = read_corpus_table(spark, larger_shop, "labels")
    held_out = (
        toxicity_scores(spark, larger_shop).filter("held_out").join(labels, "doc_id")
    )
    label_prediction_pairs = rows_of(held_out, "toxic", "predicted")
    assert label_prediction_pairs.count((1, 1)) >= 2 * label_prediction_pairs.count(
        (1, 0)
    )
    assert label_prediction_pairs.count((0, 1)) <= 0.02 * label_prediction_pairs.count(
        (0, 0)
    )
