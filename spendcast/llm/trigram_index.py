"""Inverted trigram index for finding the documents that a regular expression could match.

A pattern is compiled to a Boolean query over the lowercase trigrams that every match must contain:
``api_?key`` requires (api, pik, ike, key) or (api, pi_, i_k, _ke, key). Unsupported constructs add
no constraints, so a query may return false positives but never false negatives.
"""

import json
from collections.abc import Collection, Iterable, Mapping
from re import _parser as syntax

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    from_json,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    sequence,
    substring,
    when,
)

from spendcast.llm.corpus import text_or_empty

# Disjunctive normal form: a set of alternatives, each a set of required trigrams.
TrigramQuery = frozenset[frozenset[str]]
MATCH_ALL: TrigramQuery = frozenset([frozenset()])

_MAX_ALTERNATIVES = 16
_MAX_CLASS_SIZE = 8
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_POSITIONS_PER_BATCH = 65_536


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return the trigram query for ``pattern``, or ``MATCH_ALL`` if no trigram is required."""
    return _query_from_nodes(syntax.parse(pattern))


def min_match_length(pattern: str) -> int:
    """Return the minimum number of characters that ``pattern`` can match."""
    return syntax.parse(pattern).getwidth()[0]


def build_trigram_postings(
    docs: DataFrame, allowlist: Collection[str] | None = None
) -> DataFrame:
    """Return the distinct pairs of ``trigram`` (three bytes of lowercase text) and ``doc_id``.

    A full index supports arbitrary future patterns; ``allowlist`` limits it to the given trigrams.
    """
    last_position = length("content") - 2
    batch_starts = sequence(
        lit(1), greatest(last_position, lit(1)), lit(_POSITIONS_PER_BATCH)
    )
    positions = sequence(
        "first", least(col("first") + _POSITIONS_PER_BATCH - 1, last_position)
    )
    trigram = substring("content", col("position"), 3)
    postings = (
        docs.select("doc_id", lower(text_or_empty()).cast("binary").alias("content"))
        .withColumn("first", explode(when(last_position > 0, batch_starts)))
        .withColumn("position", explode(positions))
        .select(trigram.alias("trigram"), "doc_id")
    )
    if allowlist is not None:
        postings = postings.filter(
            col("trigram").cast("string").isin(sorted(allowlist))
        )
    return postings.distinct()


def find_matching_documents(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return the ``names`` of the queries each ``doc_id`` satisfies. No query may be ``MATCH_ALL``.

    Each alternative's posting lists are intersected by counting matched trigrams per document.
    """
    terms = [
        {
            "trigram": trigram,
            "name": name,
            "alternative": index,
            "needed": len(trigrams),
        }
        for name, query in queries.items()
        for index, trigrams in enumerate(query)
        for trigram in trigrams
    ]
    schema = "array<struct<trigram string, name string, alternative int, needed int>>"
    exploded_terms = inline(from_json(lit(json.dumps(terms)), schema))
    terms_df = postings.sparkSession.range(1, numPartitions=1).select(exploded_terms)
    terms_df = terms_df.withColumn("trigram", col("trigram").cast("binary"))
    return (
        postings.join(broadcast(terms_df), "trigram")
        .groupBy("doc_id", "name", "alternative", "needed")
        .count()
        .filter(col("count") == col("needed"))
        .groupBy("doc_id")
        .agg(collect_set("name").alias("names"))
    )


def _query_from_nodes(nodes: Iterable[tuple]) -> TrigramQuery:
    """Build the query for a sequence of regex nodes.

    Adjacent nodes that match only a few literals are concatenated before extracting trigrams.
    """
    query, pending_literals = MATCH_ALL, {""}
    for opcode, argument in nodes:
        literals = _enumerate_literals([(opcode, argument)])
        if literals and len(pending_literals) * len(literals) <= _MAX_ALTERNATIVES:
            pending_literals = {
                prefix + suffix for prefix in pending_literals for suffix in literals
            }
            continue
        query, pending_literals = _and_queries(
            query, _query_from_literals(pending_literals)
        ), literals or {""}
        if opcode in (syntax.SUBPATTERN, syntax.ASSERT):
            query = _and_queries(query, _query_from_nodes(argument[-1]))
        elif opcode is syntax.BRANCH:
            query = _and_queries(
                query,
                _drop_subsumed_alternatives(
                    set().union(*map(_query_from_nodes, argument[1]))
                ),
            )
        elif opcode in _REPEAT_OPCODES and argument[0] > 0:
            query = _and_queries(
                query, _query_from_nodes([*argument[2]] * min(argument[0], 3))
            )
    return _and_queries(query, _query_from_literals(pending_literals))


def _enumerate_literals(nodes: Iterable[tuple]) -> set[str] | None:
    """Return all lowercase ASCII strings that ``nodes`` match, or None if too many or unsupported."""
    literals = {""}
    for opcode, argument in nodes:
        if opcode is syntax.LITERAL and argument < 128:
            choices = [{chr(argument).lower()}]
        elif opcode is syntax.AT:
            choices = [{""}]
        elif opcode is syntax.IN and len(argument) <= _MAX_CLASS_SIZE:
            choices = [_enumerate_literals([member]) for member in argument]
        elif opcode is syntax.SUBPATTERN:
            choices = [_enumerate_literals(argument[-1])]
        elif opcode is syntax.BRANCH:
            choices = [_enumerate_literals(branch) for branch in argument[1]]
        elif opcode in _REPEAT_OPCODES and argument[:2] == (0, 1):
            choices = [{""}, _enumerate_literals(argument[2])]
        else:
            return None
        if None in choices:
            return None
        literals = {
            prefix + suffix for prefix in literals for suffix in set().union(*choices)
        }
        if len(literals) > _MAX_ALTERNATIVES:
            return None
    return literals


def _query_from_literals(literals: Iterable[str]) -> TrigramQuery:
    return _drop_subsumed_alternatives(
        {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in literals}
    )


def _and_queries(left: TrigramQuery, right: TrigramQuery) -> TrigramQuery:
    """Return the conjunction, or the more selective query if it has too many alternatives."""
    conjunction = _drop_subsumed_alternatives({a | b for a in left for b in right})
    if len(conjunction) <= _MAX_ALTERNATIVES:
        return conjunction
    return max(left, right, key=lambda query: min(map(len, query)))


def _drop_subsumed_alternatives(
    alternatives: Collection[frozenset[str]],
) -> TrigramQuery:
    """Drop alternatives that are strict supersets of another alternative."""
    return frozenset(a for a in alternatives if not any(b < a for b in alternatives))
