"""Detect licenses by the digest of their canonicalized text.

Canonicalization normalizes case, punctuation, whitespace and equivalent spellings, and strips list
markers and copyright lines. The result must match a known license text exactly, so a license with
an added or modified term is never mistaken for the original.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_union,
    col,
    collect_set,
    create_map,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
    when,
)

from spendcast.functions.barrier import with_optimizer_barrier
from spendcast.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    text_or_empty,
    join_document_results,
)
from spendcast.llm.joins import materialize_with_join_hint
from spendcast.llm.license_catalogue import iter_license_variants
from spendcast.sources.tables import create_small_df

# Maps spelling variants that are equivalent in license text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "programme": "program",
    "recognised": "recognized",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}
EQUIVALENT_PHRASES = {
    "copyright owner": "copyright holder",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "sub license": "sublicense",
}

_LINE_PREFIX_PATTERN = r"(?md)^[^\p{L}\p{N}\n©(]*+"
# A wrapped line can also start with "copyright", so require a symbol, year or placeholder after it.
_COPYRIGHT_LINE_PATTERN = (
    _LINE_PREFIX_PATTERN + r"(?:copyright:? *(?:\(c\)|©|\d{4}|[<\[])|©|\(c\) *\d{4}).*+"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved\.?)?"
)
_LIST_MARKER_PATTERN = _LINE_PREFIX_PATTERN + r"\(?(?:\d{1,2}|[a-h])[.)] "


def compute_license_digests(
    spark: SparkSession, license_texts: DataFrame | None = None
) -> DataFrame:
    """Map ``license, text`` rows to ``license, digest``, defaulting to the built-in catalogue."""
    if license_texts is None:
        license_texts = create_small_df(
            spark, list(iter_license_variants()), "license string, text string"
        )
    canonical = license_texts.select(
        "license", _join_lines(canonicalize_lines(text_or_empty())).alias("text")
    )
    valid = canonical.filter(col("license").isNotNull() & (col("text") != ""))
    return valid.select("license", sha2("text", 256).alias("digest")).distinct()


def scan_licenses(docs: DataFrame, license_texts: DataFrame | None = None) -> DataFrame:
    """Return the ``doc_id``, canonical ``digest`` and detected licenses for each row.

    ``license`` is set if the entire text matches a known license, with ties broken alphabetically.
    ``licenses`` also includes those that match a whole paragraph or line, such as notices.
    ``license_texts`` overrides the built-in catalogue.

    Null or empty texts have no license. Rows with a null or duplicate id are evaluated on their
    own full text. Other columns are ignored.
    """
    known_digests = materialize_with_join_hint(
        compute_license_digests(docs.sparkSession, license_texts), "license-digests"
    )
    paragraphs = transform(
        split("lines", "\n\n+"), lambda paragraph: _join_lines(paragraph)
    )
    segments = array_union(array(_join_lines(col("lines"))), paragraphs)
    segments = array_union(segments, split("lines", "\n"))
    is_full_text = col("place") == 0
    per_document = (
        select_keyed_texts(docs)
        .select(
            *DOCUMENT_KEY,
            with_optimizer_barrier(canonicalize_lines(col("text")).alias("lines")),
        )
        .select(*DOCUMENT_KEY, posexplode(segments).alias("place", "part"))
        .select(*DOCUMENT_KEY, "place", sha2("part", 256).alias("digest"))
        .join(known_digests, "digest", "left")
        .filter(is_full_text | col("license").isNotNull())
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.min(when(is_full_text, col("digest"))).alias("digest"),
            F.min(when(is_full_text, col("license"))).alias("license"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )
    scanned = join_document_results(
        select_keyed_texts(docs).drop("text"), per_document
    ).drop("text_hash")
    return scanned.withColumn("has_license", size("licenses") > 0)


def canonicalize_lines(text: Column) -> Column:
    """Normalize text to lowercase, single-spaced words in canonical spelling, keeping newlines."""
    spellings = create_map(*map(lit, chain.from_iterable(EQUIVALENT_SPELLINGS.items())))

    def normalize_spelling(word: Column) -> Column:
        return when(word.isin(*EQUIVALENT_SPELLINGS), spellings[word]).otherwise(word)

    def canonicalize_line(line: Column) -> Column:
        words = regexp_extract_all(line, lit(r"[\p{L}\p{M}\p{N}]++"), 0)
        return array_join(transform(words, normalize_spelling), " ")

    body = regexp_replace(
        lower(text), f"{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN}", ""
    )
    body = replace(body, lit("&"), lit(" and "))
    lines = array_join(transform(split(body, "\n"), canonicalize_line), "\n")
    for phrase, replacement in EQUIVALENT_PHRASES.items():
        for variant in (phrase, phrase.replace(" ", "\n")):
            lines = replace(lines, lit(variant), lit(replacement))
    return lines


def _join_lines(lines: Column) -> Column:
    return array_join(array_remove(split(lines, "\n"), ""), " ")
