"""Detect and redact credentials, using a trigram index to prefilter documents for each rule.

All document processing uses built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    col,
    concat,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from spendcast.functions.barrier import with_optimizer_barrier
from spendcast.llm.corpus import text_or_empty
from spendcast.llm.joins import materialize_with_join_hint
from spendcast.llm.spans import bind_once, replace_spans, prefix_scan
from spendcast.llm.trigram_index import (
    MATCH_ALL,
    find_matching_documents,
    min_match_length,
    build_trigram_postings,
    build_trigram_query,
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as leftmost, non-overlapping matches of ``pattern``.

    Capture group ``group`` holds the secret value and must end where the match ends. Matches whose
    value is shorter than ``min_length`` are dropped. The pattern must use only regex syntax common
    to Java and Python.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def __post_init__(self) -> None:
        if not min_match_length(self.pattern):
            raise ValueError(f"The pattern of {self.kind} matches the empty text")


# Values assigned to credential names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented token and key formats.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule("bearer", r"(?i)bearer [A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule("url_login", r"(?<=://)[^\s:/@]++:[^\s:/@]{3,}+(?=@)"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]*KEY-----)?",
    ),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start and then by rule.

    Each span has the ``start`` and ``end`` of the full match in code points, the ``rule`` index and
    ``kind``, and the ``value_start`` of the secret value. Spans from different rules may overlap.
    ``postings`` is a prebuilt trigram index of ``docs``; if omitted, one is built for the trigrams
    the rules need. A rule with no required trigram scans every document.

    Null or empty texts have no spans. Rows with a null or duplicate id are each scanned on their
    own full text. Other columns are ignored.
    """
    scanned = _with_spans(docs.select("doc_id", "text"), rules, postings)
    return scanned.select("row.doc_id", "spans")


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret value in ``docs`` with ``replacement``, merging overlapping values.

    All rows and columns are preserved, and null texts stay null. If an ``n_chars`` column exists,
    it is recomputed for redacted rows.
    """
    value_spans = arrays_zip(col("spans.value_start").alias("start"), "spans.end")
    redacted_text = replace_spans(col("row.text"), sort_array(value_spans), replacement)
    redacted = _with_spans(docs, rules, None).select(
        "row", "spans", redacted_text.alias("text")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(size("spans") > 0, length).otherwise(row.n_chars)
        )
    return redacted.select(row.alias("row")).select("row.*")


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> DataFrame:
    """Return each row of ``docs`` as a ``row`` struct, along with its secret ``spans``."""
    if len({rule.kind for rule in rules}) < max(len(rules), 1):
        raise ValueError("A scan needs at least one rule, and each of a different kind")
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    indexed_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    if postings is None:
        query_trigrams = {
            trigram
            for query in indexed_queries.values()
            for clause in query
            for trigram in clause
        }
        postings = build_trigram_postings(docs, query_trigrams)
    candidates = materialize_with_join_hint(
        find_matching_documents(postings, indexed_queries), "secret-candidates"
    )

    def apply_rule(rule_index: int, rule: SecretRule) -> Column:
        spans = _find_rule_spans(text_or_empty("row.text"), rule, rule_index)
        if rule.kind not in indexed_queries:
            return spans
        return when(array_contains("names", rule.kind), spans).otherwise(array())

    spans = sort_array(
        concat(*(apply_rule(*numbered_rule) for numbered_rule in enumerate(rules)))
    )
    return (
        docs.select(struct("*").alias("row"))
        .join(candidates, col("row.doc_id").eqNullSafe(col("doc_id")), "left")
        .select("row", with_optimizer_barrier(spans.alias("spans")))
    )


def _find_rule_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's spans, deriving offsets from the lengths of matches and the gaps between."""

    def get_lengths(strings: Column) -> Column:
        return transform(strings, lambda string: F.length(string))

    def to_span(match: Column) -> Column:
        return struct(
            (match["end"] - match["length"]).alias("start"),
            lit(rule_index).alias("rule"),
            lit(rule.kind).alias("kind"),
            match["end"].alias("end"),
            (match["end"] - match["group"]).alias("value_start"),
        )

    def build_spans(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            get_lengths(split(text, rule.pattern)), 1, size(match_lengths)
        )
        end_offsets = prefix_scan(
            zip_with(gap_lengths, match_lengths, lambda a, b: a + b), lambda a, b: a + b
        )
        group_lengths = get_lengths(
            regexp_extract_all(text, lit(rule.pattern), rule.group)
        )
        matches = arrays_zip(end_offsets, match_lengths, group_lengths).cast(
            "array<struct<end: int, length: int, group: int>>"
        )
        spans = transform(
            F.filter(matches, lambda match: match["group"] >= rule.min_length), to_span
        )
        return when(size(match_lengths) > 0, spans).otherwise(array())

    return bind_once(
        get_lengths(regexp_extract_all(text, lit(rule.pattern), 0)), build_spans
    )
