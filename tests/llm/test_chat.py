"""Tests for prefix-target chat examples. All chat turns are synthetic."""

import random
from hashlib import sha256

from spendcast.llm.chat import audit_examples, build_prefix_target_examples
from spendcast.llm.queries import chat_examples
from tests.comparing import rows_of
from tests.llm.corpora import make_random_text, table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_each_reply_is_the_target_once_with_its_full_prefix(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    rows = [(1, turn, role, f"says {turn}") for turn, role in enumerate(roles)]
    formatted_turns = [
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in rows
    ]
    examples = build_prefix_target_examples(
        table(spark, [*rows, (2, 0, "user", "anyone?")], TURN_SCHEMA)
    )
    actual = rows_of(examples, "text", "loss_start", "loss_end")
    assert [(text, text[start:end]) for text, start, end in actual] == [
        ("".join(formatted_turns[:3]), "says 2"),
        ("".join(formatted_turns[:5]), "says 4"),
    ]


def test_arbitrary_conversations_round_trip(spark):
    rng = random.Random(1)
    fragments = [*r"<|im_end|> <|im_start|> < \ | <\| assistant 😀 $1 %s".split(), "\n"]
    roles = ["user", "assistant", "assistant", "", "tool\n<|im_end|> +%"]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(8))))
            for _ in range(300 if conv_id == 0 else rng.randint(1, 6))
        ]
        for conv_id in range(80)
    }
    conversations[80] = [
        ("user", make_random_text(1, 50_000)),
        ("assistant", make_random_text(2, 50_000)),
    ]
    rows = [
        (i, n, *turn)
        for i, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    conversations[81] = [("", "x"), ("assistant", ""), *[("user", "twice")] * 2]
    conversations[81].append(("assistant", "last"))
    rows += [
        (81, None, "assistant", "last"),
        *[(81, 1, "user", "twice")] * 2,
        (81, 0, None, "x"),
    ]
    rows += [(81, 1, "assistant", None), (None, 0, "assistant", "of no conversation")]

    expected = []
    for conv_id, turns in conversations.items():
        replies = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        n_examples = sum(role == "assistant" for role, _ in turns[:-1]) + 1
        loss_summary = len(replies), digest(replies)
        expected.append(
            (conv_id, len(turns), digest(transcript), *loss_summary, n_examples)
        )
    examples = build_prefix_target_examples(
        table(spark, rows, TURN_SCHEMA), keep_unanswered=True
    )
    assert rows_of(audit_examples(examples).drop("formatted_chars")) == expected


def test_long_conversations_are_split_into_parts_without_losing_examples(spark):
    rows = [
        (n_replies, turn, "assistant" if turn < n_replies else "user", "hello")
        for n_replies in (63, 64, 65, 128)
        for turn in range(n_replies + 1)
    ]
    examples = build_prefix_target_examples(
        table(spark, rows, TURN_SCHEMA), keep_unanswered=True
    )
    expected = [(conv_id, turn + 1, turn // 64) for conv_id, turn, *_ in rows]
    assert rows_of(examples, "conv_id", "n_turns", "part") == expected


def test_plan_has_a_single_shuffle(spark, sample_shop):
    plan = (
        chat_examples(spark, sample_shop)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_examples(spark):
    assert (
        rows_of(
            audit_examples(build_prefix_target_examples(table(spark, [], TURN_SCHEMA)))
        )
        == []
    )
