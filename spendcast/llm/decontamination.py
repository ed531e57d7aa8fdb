"""Detect benchmark contamination, including copies with substituted numbers, names and units.

Documents and benchmark items are converted to templates: "Tom ran 5 km" becomes
"<name> ran <number> <unit>". Token n-grams are hash-joined in both templated and verbatim form.
Matches at the same offset form an alignment, which counts only if its slot values are consistent.
A Bloom filter drops nearly all non-matching n-grams before the shuffle. No UDFs are used.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    explode,
    explode_outer,
    get,
    least,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh64_digest

from spendcast.functions.barrier import with_optimizer_barrier
from spendcast.llm.corpus import (
    DOCUMENT_KEY,
    drop_documents,
    select_keyed_texts,
    text_or_empty,
    join_document_results,
)
from spendcast.operators.lookups import bloom_prefilter
from spendcast.sources.scratch import materialize

# Slot type codes. Templates encode all other words as their 64-bit hash.
NUMBER, NAME, UNIT = 1, 2, 3

# Spelled-out numbers.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
ninety hundred thousand million billion dozen""".split()
)
# Units with a regular "s" plural, followed by unit symbols and irregular forms.
UNIT_NOUNS = (
    """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard
mile milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint quart
gallon second minute hour day week month year cent dollar euro degree acre volt watt
joule""".split()
)
UNIT_SYMBOLS = (
    """mm cm m km ft inch inches foot feet mg g kg oz lb lbs ml l ms sec min h hr mph
percent % ° $ € £ ¥""".split()
)
# Common sentence-initial words that should not be treated as names when capitalized.
SENTENCE_OPENERS = (
    """a after all an and answer are as assume at before both but by calculate can
compute determine did do does during each every find for from given he her his how i if in is it its
last let my next no now of on or our question she since so solve some suppose that the their then
there these they this those to today we what when where which while who why will with yesterday you
your""".split()
)

_PLURAL_UNIT_NOUNS = [f"{noun}s" for noun in UNIT_NOUNS]
# Matches a word, a number, a single CJK character, or a unit symbol.
_TOKEN_PATTERN = r"[\p{L}\p{M}&&[^\u3040-\u9FFF]]++|[0-9]++(?:[.,:/][0-9]++)*+|[\u3040-\u9FFF%°\p{Sc}\p{N}]"


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    shortest_item: int = 5,
) -> DataFrame:
    """Return one row per document and benchmark ``item_id`` that share a token n-gram.

    ``matched_tokens`` counts how many of the ``item_tokens`` fall in consistent alignments, where
    values repeated in the item also repeat in the document and distinct names remain distinct.
    ``leaked`` is true if at least ``min_tokens`` match, or all tokens of a shorter item.
    ``reparameterized`` is true if any slot value differs. Case and punctuation are ignored.

    ``window`` is the n-gram size; a shorter item is matched as a single n-gram. Items with fewer
    than ``shortest_item`` tokens, including null or empty ones, are skipped to avoid chance matches.
    """
    texts = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    items = build_templates(texts.withColumn("item_hash", xxhash64("text")))
    items = items.withColumn("item_tokens", size("words"))
    items = materialize(
        items.filter(col("item_tokens") >= shortest_item), "benchmark-templates"
    )
    item_width = least("item_tokens", lit(window))
    widths = [row[0] for row in items.select(item_width).distinct().collect()] or [
        window
    ]

    n_slots = size(F.filter("template", _is_slot))
    is_informative = col("verbatim") | (3 * n_slots <= 2 * col("width"))
    item_ngrams = _build_ngrams(items, widths).filter(
        (col("width") == item_width) & is_informative
    )
    item_ngrams = item_ngrams.withColumnsRenamed(
        {"position": "item_position", "words": "item_words"}
    )

    doc_ngrams = bloom_prefilter(
        _build_ngrams(build_templates(select_keyed_texts(docs)), widths),
        item_ngrams,
        ["key"],
    )
    matches = doc_ngrams.select(*DOCUMENT_KEY, "key", "position", "words").join(
        item_ngrams, "key"
    )
    threshold = least("item_tokens", lit(min_tokens))
    return _compute_coverage(_merge_alignments(matches)).withColumn(
        "leaked", col("matched_tokens") >= threshold
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Report whether each row of ``docs`` is ``contaminated``, and by how many benchmark items.

    ``item_id`` and ``matched_tokens`` describe the longest leak, with ties broken by the highest
    id. Null or empty texts are never flagged, and an empty benchmark flags nothing. Rows with a
    null or duplicate id are evaluated on their own full text. Other columns are ignored.
    """
    leaks = find_benchmark_matches(docs, benchmark, **match_options).filter("leaked")
    per_document = leaks.groupBy(*DOCUMENT_KEY).agg(
        count("*").alias("n_items"),
        F.max(struct("matched_tokens", "item_id")).alias("longest"),
        bool_or("reparameterized").alias("reparameterized"),
    )
    return join_document_results(
        select_keyed_texts(docs).drop("text"), per_document
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "longest.item_id",
        coalesce("longest.matched_tokens", lit(0)).alias("matched_tokens"),
        coalesce("reparameterized", lit(False)).alias("reparameterized"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, preserving all columns."""
    return drop_documents(
        docs, find_benchmark_matches(docs, benchmark, **match_options).filter("leaked")
    )


def build_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words`` (lowercased token hashes) and their ``template``."""
    number_hashes = _hash_words(NUMBER_WORDS)
    unit_hashes = _hash_words([*UNIT_NOUNS, *_PLURAL_UNIT_NOUNS, *UNIT_SYMBOLS])

    def encode_token(token: Column, word_hash: Column) -> Column:
        # Relies on sort order: digits < ASCII uppercase < ASCII lowercase < non-ASCII characters.
        is_upper_or_digit = (token < "a") | (
            (token > "{") & (F.ascii(token) != F.ascii(lower(token)))
        )
        return (
            when(
                word_hash.isin(number_hashes + unit_hashes),
                when(word_hash.isin(unit_hashes), UNIT).otherwise(NUMBER),
            )
            .when(
                ~is_upper_or_digit | word_hash.isin(_hash_words(SENTENCE_OPENERS)),
                word_hash,
            )
            .when(token < "A", NUMBER)
            .otherwise(NAME)
        )

    other_cols = [name for name in texts.columns if name != "text"]
    tokens = regexp_extract_all("text", lit(_TOKEN_PATTERN), 0).alias("tokens")
    words = transform("tokens", lambda token: xxhash64(lower(token))).alias("words")
    template = zip_with("tokens", "words", encode_token).alias("template")
    return (
        texts.select(*other_cols, tokens)
        .select(*other_cols, "tokens", words)
        .select(*other_cols, with_optimizer_barrier(col("words"), template))
    )


def _hash_words(words: Iterable[str]) -> list[int]:
    """Hash each word on the driver, matching the output of Spark's ``xxhash64``."""
    return [
        int.from_bytes(xxh64_digest(word.encode(), seed=42), signed=True)
        for word in words
    ]


def _is_slot(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def _build_ngrams(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Emit every n-gram of each width twice: once keyed by its words and once by its template."""
    position = col("position")
    width = col("width")
    tokens = [when(width > i, get("view", position + i)) for i in range(max(widths))]
    views = create_map(lit(True), "words", lit(False), "template")
    ngram_cols = {
        name: F.slice(name, position + 1, width) for name in ("words", "template")
    }
    return (
        texts.select("*", explode(views).alias("verbatim", "view"))
        .withColumn("width", explode(lit(list(widths))))
        .select("*", posexplode("view").alias("position", "first_token"))
        .filter(position + width <= size("view"))
        .withColumns({"key": xxhash64("verbatim", width, *tokens), **ngram_cols})
        .drop("view", "first_token")
    )


def _merge_alignments(matches: DataFrame) -> DataFrame:
    """Merge matches at the same offset into alignments, each bounded by the item's token count."""
    token_pairs = transform(
        "template",
        lambda kind, i: struct(
            (col("item_position") + i).alias("place"),
            kind.alias("kind"),
            _normalize_slot_value(kind, get("item_words", i)).alias("original"),
            _normalize_slot_value(kind, get("words", i)).alias("found"),
        ),
    )
    offset = (col("position") - col("item_position")).alias("shift")
    return (
        matches.withColumn("token", explode(token_pairs))
        .groupBy(
            *DOCUMENT_KEY, "item_id", "item_hash", "item_tokens", "verbatim", offset
        )
        .agg(collect_set("token").alias("tokens"))
    )


def _normalize_slot_value(kind: Column, word_hash: Column) -> Column:
    plural_to_singular = map_from_arrays(
        lit(_hash_words(_PLURAL_UNIT_NOUNS)), lit(_hash_words(UNIT_NOUNS))
    )
    return coalesce(when(kind == UNIT, plural_to_singular[word_hash]), word_hash)


def _compute_coverage(alignments: DataFrame) -> DataFrame:
    """Count the item tokens covered by consistent alignments, per document and item."""

    def count_distinct(tokens: Column, *fields: str) -> Column:
        values = transform(
            tokens, lambda token: array(*(token[name] for name in fields))
        )
        return size(array_distinct(values))

    slots = F.filter("tokens", lambda token: _is_slot(token["kind"]))
    names = F.filter("tokens", lambda token: token["kind"] == NAME)
    slots_consistent = count_distinct(slots, "original", "found") == count_distinct(
        slots, "original"
    )
    names_distinct = count_distinct(names, "original", "found") == count_distinct(
        names, "found"
    )
    is_substituted = coalesce(col("token.original") != col("token.found"), lit(False))
    consistent_tokens = when(slots_consistent & names_distinct, col("tokens"))
    return (
        alignments.withColumn("token", explode_outer(consistent_tokens))
        .groupBy(*DOCUMENT_KEY, "item_id", "item_hash", "item_tokens")
        .agg(
            size(collect_set("token.place")).alias("matched_tokens"),
            bool_or(is_substituted).alias("reparameterized"),
        )
        .drop("item_hash")
    )
