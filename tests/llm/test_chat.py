"""Test chat examples against a reference rendering and by round trip. All turns are synthetic."""

from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_same_multiset,
    generate_random_texts,
    write_table,
)
from tillhouse.llm.chat import ChatTemplate, build_prefix_examples
from tillhouse.llm.queries import chat_digests, read_table

TYPES = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
INJECTION_FRAGMENTS = [
    *ChatTemplate().controls,
    "\\",
    "\\\\",
    "<",
    "<|im_",
    "end|>",
    "\n",
    "a",
    "$1",
    "🏬",
]


@pytest.fixture
def turns(spark, tmp_path):
    return lambda rows: read_table(
        spark, write_table(tmp_path, "turns", TYPES, rows), "turns"
    )


def expected_digests(rows):
    for conv_id in {row[0] for row in rows}:
        conv_turns = [
            (row[1], row[2] or "", row[3] or "") for row in rows if row[0] == conv_id
        ]
        conv_turns.sort(key=lambda row: (row[0] is None, row[0] or 0, *row[1:]))
        full_text = "".join(f"{role}\n{text}\n" for _, role, text in conv_turns)
        loss_text = "".join(text for _, role, text in conv_turns if role == "assistant")
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        yield conv_id, len(conv_turns), full_digest, len(loss_text), loss_digest


def test_builds_one_prefix_example_per_assistant_turn(turns):
    messages = [
        ("system", "S"),
        ("user", "U"),
        ("assistant", "é🏬"),
        ("assistant", ""),
        ("user", "V"),
    ]
    rendered = [
        f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>" for role, text in messages
    ]
    turns_df = turns([(1, index, *turn) for index, turn in enumerate(messages)])

    def collect_examples(**options):
        rows = sorted(build_prefix_examples(turns_df, **options).collect())
        return [(row.text, row.text[row.loss_start : row.loss_end]) for row in rows]

    expected = [("".join(rendered[:3]), "é🏬"), ("".join(rendered[:4]), "")]
    assert collect_examples() == expected
    with_turn_end = [(text, f"{reply}<|im_end|>") for text, reply in expected]
    unanswered = ("".join(rendered), "")
    assert collect_examples(keep_unanswered=True, train_turn_end=True) == [
        *with_turn_end,
        unanswered,
    ]


def test_edge_case_and_injected_turns_round_trip(turns):
    rng = Random(1)
    roles = ["user", "assistant", "assistant", None, "a\n<|im_sep|>"]
    texts = [
        *generate_random_texts(1, INJECTION_FRAGMENTS),
        *EDGE_CASE_TEXTS,
        "long " * 50_000,
    ]
    conv_ids = [None, *range(40)]
    turn_numbers = [None, *range(6)]
    rows = [(*map(rng.choice, (conv_ids, turn_numbers, roles)), text) for text in texts]
    rows += rows[:9]
    assert_same_multiset(
        (row[:5] for row in chat_digests(turns(rows)).collect()), expected_digests(rows)
    )


def test_escaped_text_contains_no_control_tokens(turns):
    template = ChatTemplate()
    turns_df = turns(
        (1, 1, "user", text) for text in generate_random_texts(2, INJECTION_FRAGMENTS)
    )
    escaped = [
        text for (text,) in turns_df.select(template.escape(col("text"))).collect()
    ]
    assert not any(token in text for text in escaped for token in template.controls)


def test_long_conversation_examples_are_spread_across_partitions(turns):
    turns_df = turns(
        (1, turn, ["user", "assistant"][turn % 2], f"text {turn}")
        for turn in range(200)
    )
    partitioned_df = build_prefix_examples(turns_df, chars_per_task=20_000)
    actual = partitioned_df.withColumn("task", spark_partition_id()).collect()
    assert_same_multiset(
        (row[:-1] for row in actual), build_prefix_examples(turns_df).collect()
    )
    assert len({row.task for row in actual}) > 2


def test_empty_input_returns_no_examples(turns):
    assert chat_digests(turns([])).collect() == []


@pytest.mark.parametrize("turn_end", ["###", "\\n", "|"])
def test_rejects_template_vulnerable_to_injection(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)
