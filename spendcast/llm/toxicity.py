"""Score document toxicity from the clauses matched by a weighted finite-state grammar.

Labelled documents, in any language, are used to learn the grammar's insult lexicon and to fit a
logistic regression that maps summed clause scores to a probability. Scores depend only on the text.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    count_if,
    crc32,
    exp,
    explode,
    left,
    lit,
    log,
    log1p,
    shiftrightunsigned,
    when,
    xxhash64,
)

from spendcast.llm.clause_grammar import (
    COMMON_INSULTS,
    STEM_WILDCARD,
    WORD_PATTERN,
    ClauseScorer,
    normalize_text,
)
from spendcast.llm.corpus import (
    DOCUMENT_KEY,
    drop_documents,
    select_keyed_texts,
    text_or_empty,
)
from spendcast.llm.shingles import Banding, sketch_documents
from spendcast.llm.tasks import map_rows
from spendcast.sources.scratch import ScratchWorkspace, workspace

DEFAULT_THRESHOLD = 0.7
# Intercept, then the two ``_feature_columns`` weights. One targeted insult makes a short text toxic.
DEFAULT_COEFFICIENTS = (-4.0, 2.0, 3.0)

_STEM_LENGTHS = range(4, 9)
_MIN_WORDS_PER_STEM = 4
_MIN_ODDS_RATIO = 20
_DEDUP_BANDING = Banding(bands=8, rows=3)
# Strength of the L2 regularization toward the default coefficients.
_PRIOR_STRENGTH = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of insulting words and stems, plus the logistic regression coefficients."""

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(COMMON_INSULTS, 1.0)
    )
    curve: tuple[float, ...] = DEFAULT_COEFFICIENTS


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    max_terms: int = 2_000,
    known_insults: Iterable[str] = COMMON_INSULTS,
) -> ToxicityModel:
    """Fit a model on the documents that have a ``toxic`` label of 0 or 1 in ``labels``.

    Samples up to ``max_training_rows`` labelled ids by lowest hash and adds up to ``max_terms``
    lexicon entries to ``known_insults``. Exact and near duplicates count once, so that their
    ordinary words are not learned as insults. Null labels and ids are ignored. An id with
    conflicting labels is toxic, and an id with several rows uses its lexicographically largest
    text. If either class has no examples, returns the known insults and the default coefficients.
    """
    seed_lexicon = dict.fromkeys(known_insults, 1.0)
    labelled = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    with workspace(docs.sparkSession, "toxicity") as scratch:
        sampled_labels = _sample_by_hash(
            scratch.store(labelled, "labelled"), max_training_rows
        )
        grouped_by_id = texts.join(broadcast(sampled_labels), "doc_id").groupBy(
            "doc_id", "toxic"
        )
        sample = scratch.store(grouped_by_id.agg(F.max("text").alias("text")), "sample")
        examples = _deduplicate_sample(sample, scratch).select("toxic", "text")
        doc_freqs = scratch.store(_document_frequencies(examples), "words")
        n_toxic, n_clean, vocab_size = doc_freqs.agg(
            F.sum("toxic"), F.sum("clean"), F.count("*")
        ).first()
        if not n_toxic or not n_clean:
            return ToxicityModel(seed_lexicon)
        learned_terms = _select_discriminative_terms(
            doc_freqs, n_toxic / (n_toxic + n_clean), vocab_size
        ).take(max_terms)
        insults = seed_lexicon | dict(learned_terms)
        training_data = (
            _aggregate_clause_scores(examples, insults)
            .select("toxic", *_feature_columns())
            .toArrow()
        )
    targets, *features = (
        column.to_numpy().astype(float) for column in training_data.columns
    )
    return ToxicityModel(
        insults, _fit_logistic_regression(np.column_stack(features), targets)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's key, ``score`` (0 to 1), matched ``n_clauses`` and summed ``evidence``.

    Null or empty text gets the same low score as any text without a match. Rows with a null or
    duplicate id are scored independently on their full text. Other columns are ignored.
    """
    intercept, *weights = model.curve
    logit = sum(
        (weight * x for weight, x in zip(weights, _feature_columns())), lit(intercept)
    )
    score = (1 / (1 + exp(-logit))).alias("score")
    clause_totals = _aggregate_clause_scores(select_keyed_texts(docs), model.insults)
    return clause_totals.select(*DOCUMENT_KEY, score, "n_clauses", "evidence")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, keeping all columns."""
    return drop_documents(
        docs, score_toxicity(docs, model).filter(col("score") >= threshold)
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the deterministic one-third holdout set for evaluation."""
    return crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def _feature_columns() -> list[Column]:
    """Return the log-scaled features: total evidence and evidence per hundred words."""
    density = 100 * col("evidence") / (col("n_words") + 10)
    return [log1p("evidence").alias("amount"), log1p(density).alias("density")]


def _aggregate_clause_scores(df: DataFrame, insults: Mapping[str, float]) -> DataFrame:
    """Replace the last column, ``text``, with ``n_words``, ``n_clauses`` and ``evidence``."""

    def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        scorer = ClauseScorer(insults)
        for *passthrough, text in rows:
            n_words, scores = scorer.read(text)
            yield *passthrough, n_words, len(scores), float(sum(scores))

    passthrough_schema = df.drop("text").schema.toDDL()
    return map_rows(
        df,
        score_partition,
        f"{passthrough_schema}, n_words long, n_clauses long, evidence double",
    )


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by id hash, prefiltering to sort only about twice as many."""
    uniform_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    candidates = df.filter(uniform_hash * df.count() < 2 * max_rows + 20)
    return candidates.orderBy(uniform_hash, "doc_id").limit(max_rows)


def _deduplicate_sample(sample: DataFrame, scratch: ScratchWorkspace) -> DataFrame:
    """Keep the documents that have the smallest id in all of their MinHash buckets."""
    buckets = sketch_documents(sample, 3, _DEDUP_BANDING).select(
        "doc_id", explode("buckets").alias("bucket")
    )
    min_id_counts = (
        buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    canonical_ids = scratch.store(
        min_id_counts.filter(col("count") >= _DEDUP_BANDING.bands), "originals"
    )
    return sample.join(broadcast(canonical_ids), "doc_id", "left_semi")


def _document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each ``word``."""

    def count_words(rows: Iterator[tuple]) -> Iterator[tuple]:
        toxic, clean = Counter(), Counter()
        for is_toxic, text in rows:
            (toxic if is_toxic else clean).update(
                set(WORD_PATTERN.findall(normalize_text(text)))
            )
        return (
            (word, toxic[word], clean[word]) for word in toxic.keys() | clean.keys()
        )

    partial_counts = map_rows(
        examples, count_words, "word string, toxic long, clean long"
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )


def _select_discriminative_terms(
    doc_freqs: DataFrame, toxic_share: float, vocab_size: int
) -> DataFrame:
    """Return words and stems significantly associated with toxic examples, strongest first.

    To correct for multiple testing, the likelihood ratio must exceed the vocabulary size. A stem
    pools the counts of rare words with a common prefix, so an insult's variants are detected with
    less data than any single variant would need.
    """
    word = col("word")
    toxic = col("toxic")
    clean = col("clean")
    stems = [
        when(
            F.length(word) >= length,
            concat(left(word, lit(length)), lit(STEM_WILDCARD)),
        )
        for length in _STEM_LENGTHS
    ]

    def log_ratio_term(count: Column, expected_share: float) -> Column:
        return when(
            count > 0, count * log(count / (toxic + clean) / expected_share)
        ).otherwise(0)

    log_likelihood_ratio = log_ratio_term(toxic, toxic_share) + log_ratio_term(
        clean, 1 - toxic_share
    )
    odds_ratio = toxic / (clean + 0.5) * (1 - toxic_share) / toxic_share
    return (
        doc_freqs.withColumn("term", explode(array_compact(array(word, *stems))))
        .groupBy("term")
        .agg(
            F.sum(toxic).alias("toxic"),
            F.sum(clean).alias("clean"),
            count_if(toxic > clean).alias("forms"),
        )
        .filter(
            ~col("term").endswith(STEM_WILDCARD) | (col("forms") >= _MIN_WORDS_PER_STEM)
        )
        .filter(
            (log_likelihood_ratio > math.log(vocab_size))
            & (odds_ratio >= _MIN_ODDS_RATIO)
        )
        .orderBy(log_likelihood_ratio.desc(), "term")
        .select("term", toxic / (toxic + clean + 1))
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps, with the default coefficients as prior."""
    design_matrix = np.insert(features, 0, 1.0, axis=1)
    prior = np.array(DEFAULT_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(100):
        probabilities = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        gradient = design_matrix.T @ (targets - probabilities) - _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(coefficients)), gradient
        )
        coefficients += step / max(1, np.abs(step).max())
    return tuple(coefficients.round(6).tolist())
