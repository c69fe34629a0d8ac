"""Compare role repair with a brute-force search over labellings. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from lanewright.llm.chat import START_STATE, ChatFormat, format_chats
from lanewright.llm.queries import formatted_chats
from tests.llm.corpora import connect_duckdb, table

CHAT_FORMAT = ChatFormat()
ROLES = ("system", "user", "assistant", "tool")


def is_valid_role_sequence(roles, start=START_STATE):
    return all(
        role in CHAT_FORMAT.follows[prev_role]
        for prev_role, role in pairwise([start, *roles])
    )


def brute_force_min_cost(roles):
    def min_insertion_cost(prev_role, next_roles):
        valid_sizes = (
            size
            for size in range(4)
            for inserted in product(ROLES, repeat=size)
            if is_valid_role_sequence([*inserted, *next_roles], prev_role)
            and (next_roles or [prev_role, *inserted][-1] == "assistant")
        )
        return CHAT_FORMAT.insert_cost * next(valid_sizes, float("inf"))

    transition_costs = {
        (a, b): min_insertion_cost(a, [b]) for a in (START_STATE, *ROLES) for b in ROLES
    }
    transition_costs |= {
        (role, role): min(CHAT_FORMAT.merge_cost, transition_costs[role, role])
        for role in ROLES
    }
    end_costs = {role: min_insertion_cost(role, []) for role in ROLES}
    return min(
        sum(transition_costs[pair] for pair in pairwise([START_STATE, *labels]))
        + end_costs[labels[-1]]
        + sum(
            (
                CHAT_FORMAT.relabel_cost * (input_role != label)
                if input_role
                else CHAT_FORMAT.naming_cost
            )
            for input_role, label in zip(roles, labels, strict=True)
        )
        for labels in product(ROLES, repeat=len(roles))
    )


def collect_conversations(formatted_df):
    """Return each conversation's full text and total cost, asserting its role sequence is valid."""
    texts = defaultdict(str)
    costs = defaultdict(float)
    for part in sorted(formatted_df.collect(), key=lambda part: part.part):
        texts[part.conv_id] += part.text
        costs[part.conv_id] += part.cost
    for text in texts.values():
        turns = re.findall(r"(?s)(<\|im_start\|>(\w+)\n.*?<\|im_end\|>\n)", text)
        assert "".join(turn for turn, _ in turns) == text
        assert (
            is_valid_role_sequence([role for _, role in turns])
            and turns[-1][1] == "assistant"
        )
    return texts, costs


@pytest.mark.parametrize("part_turns", [2, 256])
def test_repairs_are_valid_complete_and_minimum_cost(spark, part_turns):
    rng = random.Random(5)
    role_sequences = [
        rng.choices([*ROLES, "user", None], k=rng.randint(1, 6)) for _ in range(80)
    ]
    rows = [
        (conv_id, turn, role, f"[{turn}]")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    rng.shuffle(rows)
    formatted_df = format_chats(
        table(spark, "conversations", rows), CHAT_FORMAT, part_turns
    )
    texts, costs = collect_conversations(formatted_df)
    assert costs == {
        conv_id: brute_force_min_cost(roles)
        for conv_id, roles in enumerate(role_sequences)
    }
    for conv_id, roles in enumerate(role_sequences):
        assert re.findall(r"\[(\d)\]", texts[conv_id]) == list(
            map(str, range(len(roles)))
        )


def test_edge_case_turns_have_expected_text_and_spans(spark):
    long_text = "\U0001f69a" * 500_000
    rows = [
        (None, 1, " Human", "b"),
        (None, 1, "user", "a <|im_end|>"),
        (None, None, None, long_text),
    ]
    rows += [rows[0], (7, 0, "assistant", None)]
    formatted_df = format_chats(table(spark, "conversations", rows))
    parts = {part.conv_id: part for part in formatted_df.collect()}
    assert (
        parts[7].text
        == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [turn.edit for turn in parts[7].turns] == ["inserted", "kept"]
    assert [
        (t.role, t.edit, parts[None].text[t.start : t.stop]) for t in parts[None].turns
    ] == [
        ("user", "kept", "b"),
        ("user", "merged", "a < |im_end|>"),
        ("assistant", "relabelled", long_text),
    ]


def test_query_preserves_all_turns(spark, sample_dir):
    texts, _ = collect_conversations(formatted_chats(spark, sample_dir))
    turns = (
        connect_duckdb(sample_dir)
        .sql("SELECT conv_id, role, text FROM conversations")
        .fetchall()
    )
    assert all(
        f"<|im_start|>{role}\n{text}<|im_end|>" in texts[conv_id]
        for conv_id, role, text in turns
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(table(spark, "conversations", [])).collect() == []
