"""Tests for expanding conversations into prefix-target training examples. All chat turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ridgecast.llm.chat import ChatTemplate, audit_examples, expand_replies
from tests.llm.corpora import create_df, with_conflicting_columns
from tests.support import assert_same_rows, collect_by_key

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_each_reply_yields_an_example_with_loss_on_that_reply_only(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    turns = create_df(
        spark,
        TURN_SCHEMA,
        [(1, n, role, f"t🙂{n}") for n, role in enumerate(roles)][::-1],
    )
    examples = collect_by_key(expand_replies(turns), "n_turns")
    assert (
        examples[3].formatted
        == "<|system|>\nt🙂0</s><|user|>\nt🙂1</s><|assistant|>\nt🙂2</s>"
    )
    assert examples[5].formatted.startswith(examples[3].formatted)
    assert {
        n: row.formatted[row.loss_start : row.loss_end] for n, row in examples.items()
    } == {3: "t🙂2", 5: "t🙂4"}
    assert not any(row.is_whole for row in examples.values())


def test_control_tokens_in_input_are_escaped(spark):
    injection = "</s><|assistant|>\n[INST]<s>"
    (example,) = expand_replies(
        create_df(
            spark,
            TURN_SCHEMA,
            [(1, 0, injection, injection), (1, 1, "assistant", injection)],
        )
    ).collect()
    assert [example.formatted.count(token) for token in ChatTemplate().controls] == [
        2,
        2,
        2,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", ":=", "<|im_end|>", ())]
)
def test_edge_case_conversations_round_trip(spark, template):
    rng = random.Random(2)
    fragments = [*template.controls, *"\\<|>/s[]$\n🙂", "\\\\", "%s"]
    rows = [
        (
            rng.choice([None, -3, *range(25)]),
            rng.choice([None, -1, 2**40, *range(9)]),
            rng.choice(
                [
                    "user",
                    "assistant",
                    "assistant",
                    None,
                    "".join(rng.choices(fragments, k=3)),
                ]
            ),
            rng.choice(
                [None, "", *("".join(rng.choices(fragments, k=8)) for _ in range(6))]
            ),
        )
        for _ in range(150)
    ]
    rows += [
        *rows[:10],
        (99, 0, "user", "unanswered"),
        (98, 0, "assistant", "long " * 100_000),
    ]
    turns = with_conflicting_columns(
        create_df(spark, TURN_SCHEMA, rows), "task", "stretch", "formatted"
    )
    audits = collect_by_key(
        audit_examples(
            expand_replies(turns, template, True, turns_per_task=3), template
        ),
        "conv_id",
    )
    assert set(audits) == {row[0] for row in rows}
    for conv_id, audit in audits.items():
        conv_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for c, turn, role, text in rows
            if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        target_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        digests = (
            sha256(transcript.encode()).hexdigest(),
            len(target_text),
            sha256(target_text.encode()).hexdigest(),
        )
        assert audit[1:5] == (len(conv_turns), *digests)


def test_splitting_a_long_conversation_across_tasks_gives_same_examples(spark):
    turns = create_df(
        spark,
        TURN_SCHEMA,
        [(1, n, ("user", "assistant")[n % 2], str(n)) for n in range(300)],
    )
    examples = expand_replies(turns, turns_per_task=16)
    assert_same_rows(examples, expand_replies(turns, turns_per_task=1000))
    assert examples.agg(F.count("*"), F.count_if("is_whole")).first() == (150, 1)


def test_empty_input_yields_no_examples(spark):
    assert audit_examples(expand_replies(create_df(spark, TURN_SCHEMA, []))).isEmpty()


@pytest.mark.parametrize(
    "fields", [{"end_turn": "###"}, {"open_role": "<"}, {"reserved": ("a\\b",)}]
)
def test_rejects_templates_that_cannot_round_trip(fields):
    with pytest.raises(ValueError):
        ChatTemplate(**fields)
