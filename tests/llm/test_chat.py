"""Tests for aggregating and rendering chat event logs. All turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.chat import EVENT_KINDS, ChatTemplate, format_chats
from tallyhouse.operators.skew import HOT_KEY_ROWS_SETTING
from tests.helpers import assert_rows, configured, create_df
from tests.llm.helpers import LONG_TEXT, with_conflicting_columns

EVENT_SCHEMA = (
    "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string,"
    " text string"
)
EDGE_CASE_FRAGMENTS = [
    "\\",
    "<turn>",
    "</turn>\n",
    "<text>",
    "### ",
    "#",
    "<",
    "<|",
    "$0",
    "😀",
    "\n",
    "x",
    "{{",
]


def parse_conversations(parts_df, template=ChatTemplate()):
    """Return the parsed turns and loss-span texts for each conversation."""
    turns = template.read_turns(col("text"))
    loss_texts = template.read_spans(col("text"), col("loss_spans"))
    conversations = {}
    for conv_id, *arrays in (
        parts_df.orderBy("part").select("conv_id", turns, loss_texts).collect()
    ):
        for acc, values in zip(conversations.setdefault(conv_id, ([], [])), arrays):
            acc += values
    return conversations


def replay_events(events):
    """Compute the expected turns and loss-span texts by replaying events sequentially."""
    messages = {}
    for *key, _, kind, role, text in sorted(set(events), key=lambda event: event[3]):
        is_active, previous_role, content = messages.get(tuple(key), (True, "", ""))
        if kind != "delta":
            is_active, content = kind != "delete", ""
        messages[tuple(key)] = is_active, role or previous_role, content + (text or "")
    expected = {}
    for (conv_id, *_), (is_active, role, text) in sorted(messages.items()):
        if is_active:
            turns, loss_texts = expected.setdefault(conv_id, ([], []))
            turns.append((role, text))
            loss_texts += [text] * (role == "assistant")
    return expected


def test_formats_chat_with_one_shuffle_and_no_python_udfs(spark, capsys):
    events = [
        (1, 1, 11, 6, "delta", None, "<turn>"),
        (1, 0, 10, 0, "message", "user", "Hlelo"),
        (1, 1, 11, 1, "message", "assistant", None),
        (1, 1, 11, 2, "delta", None, "What?"),
        (1, 0, 10, 3, "edit", None, "Hello"),
        (1, 1, 11, 4, "regenerate", None, ""),
        *[(1, 1, 11, 5, "delta", None, "Hi ")] * 2,
    ]
    parts_df = format_chats(create_df(spark, EVENT_SCHEMA, events))
    expected_text = (
        "<turn>user<text>Hello</turn>\n<turn>assistant<text>Hi <\\turn></turn>\n"
    )
    parts_df.explain()
    assert parts_df.collect() == [(1, 0, 2, expected_text, [(50, 60)])]
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    ("hot_rows", "template"),
    [
        (10**6, ChatTemplate()),
        (200, ChatTemplate("{a", "{b", "{c", reserved=("##", "<turn>"))),
    ],
)
def test_random_events_match_sequential_replay(spark, hot_rows, template):
    rng = random.Random(1)
    events = []
    for seq in rng.sample(range(-9000, 30_000), 900):
        turn = rng.randrange(12)
        kind = rng.choice([*EVENT_KINDS, *["delta"] * 8])
        text = rng.choice(
            [None, *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=k)) for k in range(6))]
        )
        role = rng.choice(["assistant", "assistant", "user", "</turn>\n{c\n", None])
        events.append(
            (rng.choice([0] * 20 + [*range(40)]), turn, turn, seq, kind, role, text)
        )
    with configured(spark, {HOT_KEY_ROWS_SETTING: hot_rows}):
        parts_df = format_chats(
            create_df(spark, EVENT_SCHEMA, events + events[::5]),
            template,
            turns_per_part=5,
        )
    assert parse_conversations(parts_df, template) == replay_events(events)


def test_handles_edge_case_events(spark):
    events = [
        (None, None, None, None, "message", None, None),
        (None, 7, 1, 1, "message", "assistant", "tie b"),
        (None, 7, 2, 2, "message", "assistant", "tie a"),
        (None, 7, 3, 3, "message", "assistant", "tie a"),
        (2, 0, 0, 5, "delta", "assistant", LONG_TEXT),
        (2, 0, 0, None, "delta", None, "first "),
        (2, 0, 0, 6, None, "user", "ignored"),
        (3, 0, 0, 0, "delete", "user", "gone"),
    ]
    events_df = with_conflicting_columns(
        create_df(spark, EVENT_SCHEMA, events), ["log", "part", "start", "span", "head"]
    )
    tied_texts = ["tie a", "tie a", "tie b"]
    long_text = "first " + LONG_TEXT
    assert parse_conversations(format_chats(events_df)) == {
        None: ([*(("assistant", text) for text in tied_texts), ("", "")], tied_texts),
        2: ([("assistant", long_text)], [long_text]),
    }
    assert_rows(format_chats(events_df.limit(0)), [])


@pytest.mark.parametrize("closing", ["<", "<\\end>", "<end<"])
def test_rejects_template_vulnerable_to_delimiter_injection(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
