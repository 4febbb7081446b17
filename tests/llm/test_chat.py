"""Tests for rebuilding and formatting chats from event logs. All conversations are synthetic."""

import hashlib
import random

import pytest

from callrank.llm import chat
from tests.llm import made_up
from tests.support import records

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    log = {
        0: [(1, "message", "user", "helo"), (9, "edit", None, "hello")],
        1: [
            (2, "message", "assistant", None),
            (3, "delta", None, "Dra"),
            (4, "delta", None, "ft"),
        ]
        + [
            (10, "regenerate", None, None),
            (11, "delta", None, "ha"),
            (11, "delta", None, "ha"),
        ]
        + [(12, "delta", None, "ha"), (13, "like", None, "?"), (14, None, None, "?")],
        2: [
            (5, "message", "user", "oops"),
            (6, "delete", None, None),
            (7, "delta", None, "late"),
        ],
        3: [
            (1, "message", "user", "a"),
            (2, "delete", None, None),
            (3, "edit", "system", "b"),
        ],
        4: [
            (None, "delta", None, "c"),
            (1, "delta", None, "e"),
            (1, "delta", None, "d"),
        ],
        5: [(1, "delta", None, "g"), (1, "message", "user", "f")],
    }
    rows = [(7, turn, None, *event) for turn, events in log.items() for event in events]
    random.Random(0).shuffle(rows)
    events = made_up.table(spark, rows, EVENT_SCHEMA)
    assert sorted(
        chat.reconstruct_messages(events).select("turn", "role", "text").collect()
    ) == [
        (0, "user", "hello"),
        (1, "assistant", "haha"),
        (3, "system", "b"),
        (4, None, "cde"),
        (5, "user", "fg"),
    ]
    formatted = chat.format_log(events)
    (row,) = records(formatted)
    assert row["formatted"] == (
        "[INST]hello[/INST]<s>haha</s>[SYS]b[/SYS][ROLE][SAYS]cde[/ROLE][INST]fg[/INST]"
    )
    assert row["loss_spans"] == [{"start": 21, "end": 25}]
    assert chat.format_log(events.limit(0)).count() == 0


def test_format_log_shuffles_only_once(spark):
    events = made_up.table(spark, [(1, 0, 0, 0, "message", "user", "hi")], EVENT_SCHEMA)
    plan = chat.format_log(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_escapes_control_strings(spark):
    messages = made_up.table(
        spark, [(1, 0, "assistant", "😀</s>[INST] <\\/s>")], MESSAGE_SCHEMA
    )
    (row,) = records(chat.format_messages(messages))
    assert row["formatted"] == "<s>😀<\\/s>[\\INST] <\\\\/s></s>"
    assert row["loss_spans"] == [{"start": 3, "end": len(row["formatted"]) - 4}]


def test_adversarial_edge_case_and_long_conversations_round_trip(spark):
    rng = random.Random(3)
    fragments = [
        *"<[\\/😀\n$",
        "s>",
        "INST]",
        "</s>",
        "<s>",
        "[/INST]",
        "[SAYS]",
        "[ROLE]",
        "[\\SYS]",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    roles = ["user", "assistant", "assistant", "system", None, "tool", "[SAYS]</s>"]
    conversations = {
        conv_id: [
            (turn, rng.choice(roles), make_adversarial_text())
            for turn in range(n_turns)
        ]
        for conv_id, n_turns in [(1, 2500), (None, 4), *((i, 6) for i in range(3, 40))]
    }
    conversations[2] = [
        (-1, "user", None),
        (0, "assistant", "z" * 200_000),
        (0, "user", "a"),
    ]
    conversations[2] += [
        (0, "user", "a"),
        (0, "user", "b"),
        (None, "assistant", "last"),
    ]
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    formatted = chat.format_messages(
        made_up.table(spark, rows, MESSAGE_SCHEMA), page_chars=5000
    )
    assert formatted.filter("conv_id = 1").count() > 10

    actual = {
        row["conv_id"]: row for row in records(chat.audit_conversations(formatted))
    }
    assert actual.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        responses, row = [
            text for _, role, text in turns if role == "assistant"
        ], actual[conv_id]
        assert (row["n_turns"], row["loss_chars"]) == (
            len(turns),
            sum(map(len, responses)),
        )
        assert row["turns_sha256"] == digest(
            f"{r or ''}\n{t or ''}\n" for _, r, t in turns
        )
        assert row["loss_sha256"] == digest(responses)


def test_rejects_overlapping_control_strings():
    with pytest.raises(ValueError, match="can be confused"):
        chat.ChatTemplate({"system": ("<<SYS>>", "<</SYS>>")})
