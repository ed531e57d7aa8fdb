"""Convert chats to training examples: one per assistant turn, with all earlier turns as context.

Each turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Within the text, ``<|`` is escaped
by inserting a backslash between the two characters, and sequences that already look escaped get
an extra one. This prevents control token injection and keeps the escaping reversible.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    format_string,
    get,
    inline,
    instr,
    isnull,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    url_decode,
    url_encode,
    when,
)

from spendcast.functions.barrier import with_optimizer_barrier
from spendcast.llm.corpus import text_or_empty
from spendcast.llm.joins import materialize_with_join_hint
from spendcast.llm.spans import prefix_scan

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"

# Output size is quadratic in conversation length, so split long ones across tasks to avoid skew.
_EXAMPLES_PER_PART = 64
_PART_COLUMNS = ("conv_id", "part", "n_parts")


def build_prefix_target_examples(
    turns_df: DataFrame, keep_unanswered: bool = False
) -> DataFrame:
    """Expand rows of ``conv_id, turn, role, text`` into one example per assistant turn.

    Returns ``conv_id``, ``n_turns`` (in the example), ``is_last`` (whether it includes the
    conversation's last turn), the formatted ``text``, and ``loss_start`` and ``loss_end``: the code
    point offsets of the final reply, which is the only trainable span. Turns after the last reply
    contribute no loss and are dropped, unless ``keep_unanswered`` is set, which adds one example
    with an empty loss span. The text goes through a single shuffle. A long conversation is split
    across ``n_parts`` tasks, each of which generates one ``part`` of its examples.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are
    dropped. Nothing is truncated, so a whole conversation must fit in the single row of its last
    example. Other columns are ignored.
    """
    targets = F.filter(
        "targets",
        lambda target: target["is_reply"] | (target["is_last"] & lit(keep_unanswered)),
    )
    part_targets = F.slice(
        targets, col("part") * _EXAMPLES_PER_PART + 1, _EXAMPLES_PER_PART
    )
    return (
        _build_transcripts(_replicate_turns_per_part(turns_df))
        .select(*_PART_COLUMNS, "transcript", inline(part_targets))
        .select(
            "conv_id",
            "n_turns",
            "is_last",
            left("transcript", col("loss_end") + len(TURN_END)).alias("text"),
            "loss_start",
            "loss_end",
            "part",
            "n_parts",
        )
    )


def audit_examples(examples_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums to reconcile the examples with the input.

    Returns ``conv_id``; ``n_turns`` and ``turns_sha256`` (over role and text, one line each) parsed
    from the example that includes the last turn, or null if there is none; ``loss_chars`` and
    ``loss_sha256`` over all trainable text in order; ``formatted_chars`` and ``n_examples``.
    Each part is aggregated in the partition that generated it, so the only text shuffled is the
    replies of long conversations.
    """
    turns = when(col("is_last"), parse_turns(col("text")))
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    loss_start = col("loss_start")
    loss_end = col("loss_end")
    trainable_text = substring("text", loss_start + 1, loss_end - loss_start)
    reply = struct("n_turns", unescape_control_tokens(trainable_text).alias("text"))
    parsed_df = examples_df.select(
        *_PART_COLUMNS,
        turns.alias("turns"),
        reply.alias("reply"),
        length("text").alias("chars"),
    )
    parts_df = parsed_df.groupBy(*_PART_COLUMNS).agg(
        F.max(array_size("turns")).alias("n_turns"),
        F.max(_sha256_digest(array_join(lines, ""))).alias("turns_digest"),
        _concat_in_order(col("reply")).alias("text"),
        F.sum("chars").alias("chars"),
        count("*").alias("n_examples"),
    )
    is_single_part = col("n_parts") == 1
    loss_digest = coalesce(
        F.max(when(is_single_part, _sha256_digest(col("text")))),
        _sha256_digest(_concat_in_order(when(~is_single_part, struct("part", "text")))),
    )
    return parts_df.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        lower(F.hex(F.max("turns_digest"))).alias("turns_sha256"),
        F.sum(length("text")).alias("loss_chars"),
        lower(F.hex(loss_digest)).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.sum("n_examples").alias("n_examples"),
    )


def escape_control_tokens(text: Column) -> Column:
    """Escape control tokens by inserting a backslash after the opening ``<``."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape_control_tokens(text: Column) -> Column:
    """Reverse ``escape_control_tokens``."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def parse_turns(formatted_text: Column) -> Column:
    """Parse a formatted example into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(block: Column) -> Column:
        header_length = instr(block, "\n")
        body = substring(
            block, header_length + 1, length(block) - header_length - len(TURN_END)
        )
        role = url_decode(left(block, header_length - 1))
        return struct(role.alias("role"), unescape_control_tokens(body).alias("text"))

    blocks = F.filter(
        split(formatted_text, rf"\Q{TURN_START}\E"), lambda block: block != ""
    )
    return transform(blocks, parse_turn)


def _sha256_digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _concat_in_order(indexed_texts: Column) -> Column:
    """Aggregate ``(index, text)`` structs into one string, ordered by index."""
    return array_join(array_sort(collect_list(indexed_texts))["text"], "")


def _replicate_turns_per_part(turns_df: DataFrame) -> DataFrame:
    """Replicate each turn once per ``part`` of its conversation; nearly all have a single part."""
    turns_df = turns_df.select("conv_id", "turn", "role", "text").filter(
        col("conv_id").isNotNull()
    )
    n_full_parts = floor(count_if(col("role") == ASSISTANT) / _EXAMPLES_PER_PART)
    part_counts_df = turns_df.groupBy("conv_id").agg(
        (n_full_parts + 1).cast("int").alias("n_parts")
    )
    multi_part_df = materialize_with_join_hint(
        part_counts_df.filter(col("n_parts") > 1), "long-conversations"
    )
    return (
        turns_df.join(multi_part_df, "conv_id", "left")
        .fillna({"n_parts": 1})
        .withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
    )


def _build_transcripts(turns_df: DataFrame) -> DataFrame:
    """Build each conversation's formatted ``transcript`` and the loss offsets of each turn."""

    def format_turn(turn: Column) -> Column:
        header = [lit(TURN_START), url_encode(turn["role"]), lit("\n")]
        return concat(*header, escape_control_tokens(turn["text"]), lit(TURN_END))

    def build_target(end_offset: Column, index: Column) -> Column:
        turn = get("turns", index)
        is_reply = turn["role"] == ASSISTANT
        loss_end = end_offset - len(TURN_END)
        loss_length = when(
            is_reply, length(escape_control_tokens(turn["text"]))
        ).otherwise(0)
        return struct(
            (index + 1).alias("n_turns"),
            is_reply.alias("is_reply"),
            (index + 1 == size("turns")).alias("is_last"),
            (loss_end - loss_length).alias("loss_start"),
            loss_end.alias("loss_end"),
        )

    role = coalesce("role", lit("")).alias("role")
    sortable_turn = struct(isnull("turn"), "turn", role, text_or_empty().alias("text"))
    end_offsets = prefix_scan(
        transform("blocks", lambda text: length(text)), lambda acc, x: acc + x
    )
    transcript = array_join("blocks", "").alias("transcript")
    return (
        turns_df.groupBy(*_PART_COLUMNS)
        .agg(sort_array(collect_list(sortable_turn)).alias("turns"))
        .withColumn("blocks", transform("turns", format_turn))
        .select(
            *_PART_COLUMNS,
            with_optimizer_barrier(
                transcript, transform(end_offsets, build_target).alias("targets")
            ),
        )
    )
