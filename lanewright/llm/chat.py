"""Render conversations for training after a minimum-cost repair of their role sequence.

A finite automaton defines the valid role transitions. Each turn can keep its role or be relabelled,
and can be merged into the previous turn or be preceded by empty turns. Each turn therefore maps to
a state transition cost matrix, and the best repair is a shortest path through these matrices.

The matrices compose by min-plus multiplication. A long conversation is therefore split into parts,
each part is reduced to one matrix, and the same search over those matrices determines the state at
every part boundary. No task has to hold an entire long conversation.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from lanewright.llm.batches import flat_map_rows
from lanewright.llm.steps import materialize_as_table
from lanewright.operators.reuse import CountedFrame, prepare_lookup_table
from lanewright.operators.running import sum_before, with_running_aggregates

START_STATE = "start"

_KEY_SCHEMA = "key struct<conv_id: bigint>"
_RESULT_SCHEMA = (
    "conv_id bigint, part bigint, text string, cost double, turns array<struct<turn: bigint,"
    " given_role: string, role: string, edit: string, start: bigint, stop: bigint>>"
)


@dataclass(frozen=True)
class ChatFormat:
    """Valid role transitions, repair costs and the chat template. Defaults to ChatML.

    Attributes:
        follows: The roles allowed after each role, and after ``START_STATE``.
        last_roles: The roles that may end a conversation.
        aliases: Alternative role names. Names are trimmed and lowercased before matching.
        naming_cost: The cost of assigning a role to a turn whose role is null or unknown.
        markers: Strings reserved for the template. In turn text, they are escaped by inserting
            a space.
    """

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            START_STATE: ("user", "system"),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "system": ("user",),
            "tool": ("assistant",),
        }
    )
    last_roles: Sequence[str] = ("assistant",)
    aliases: Mapping[str, str] = field(
        default_factory=lambda: {
            "human": "user",
            "bot": "assistant",
            "model": "assistant",
            "developer": "system",
            "function": "tool",
        }
    )
    merge_cost: float = 2.0
    insert_cost: float = 3.0
    relabel_cost: float = 5.0
    naming_cost: float = 1.0
    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    markers: Sequence[str] = ("<|im_start|>", "<|im_end|>")


class RoleAutomaton:
    """A chat format's cost matrices. A state is the previous turn's role; state 0 is the start."""

    def __init__(self, chat: ChatFormat) -> None:
        self.chat = chat
        self.states = [
            START_STATE,
            *(role for role in chat.follows if role != START_STATE),
        ]
        self.routes = {state: self._routes_from(state) for state in self.states}
        step_costs = np.array(
            [[self._step_cost(a, b) for b in self.states] for a in self.states]
        )
        self._matrices = {None: step_costs + chat.naming_cost} | {
            role: step_costs + chat.relabel_cost * (np.array(self.states) != role)
            for role in self.states[1:]
        }
        self._ending_costs = np.array(
            [chat.insert_cost * len(self.ending(s)) for s in self.states]
        )

    def _routes_from(self, state: str) -> dict[str, tuple[str, ...]]:
        """Find the shortest route from ``state`` to each reachable role by breadth-first search."""
        routes, queue = {state: ()}, [state]
        for current in queue:
            for role in self.chat.follows[current]:
                if role not in routes:
                    routes[role] = (*routes[current], role)
                    queue.append(role)
        return routes

    def fillers(self, state: str, role: str) -> tuple[str, ...] | None:
        """Return the fewest empty turns needed before a ``role`` turn, or None if unreachable."""
        routes = self.routes[state]
        candidates = (
            route for end, route in routes.items() if role in self.chat.follows[end]
        )
        return min(candidates, key=len, default=None)

    def ending(self, state: str) -> tuple[str, ...]:
        """Return the fewest empty turns needed to end a conversation from ``state``."""
        routes = self.routes[state]
        if not (
            endings := [routes[role] for role in self.chat.last_roles if role in routes]
        ):
            raise ValueError(f"no conversation can end after {state}")
        return min(endings, key=len)

    def _filling_cost(self, state: str, role: str) -> float:
        fillers = self.fillers(state, role)
        return math.inf if fillers is None else self.chat.insert_cost * len(fillers)

    def merges(self, state: str, role: str) -> bool:
        """Return whether a ``role`` turn should be merged into the previous turn."""
        return (
            state == role != START_STATE
            and self.chat.merge_cost <= self._filling_cost(state, role)
        )

    def _step_cost(self, state: str, role: str) -> float:
        return (
            self.chat.merge_cost
            if self.merges(state, role)
            else self._filling_cost(state, role)
        )

    def role_of(self, name: str | None) -> str | None:
        """Resolve a name or alias to its canonical role, or None if it is unknown."""
        name = (name or "").strip().lower()
        name = self.chat.aliases.get(name, name)
        return name if name in self._matrices else None

    def matrix(self, item: dict) -> np.ndarray:
        """Return the transition cost matrix of a turn (with ``role``) or part (with ``costs``)."""
        if "costs" in item:
            return np.reshape(item["costs"], (len(self.states), -1))
        return self._matrices[self.role_of(item["role"])]

    def product(self, items: Sequence[dict]) -> np.ndarray:
        """Return the min-plus product of the items' cost matrices, in order."""
        return reduce(
            lambda a, b: (a[:, :, None] + b).min(axis=1), map(self.matrix, items)
        )

    def cheapest_path(
        self, items: Sequence[dict], entry_state: int, exit_state: int | None
    ) -> list[int]:
        """Return the Viterbi path, including ``entry_state``; no ``exit_state`` ends the chat."""
        costs = np.where(np.arange(len(self.states)) == entry_state, 0, math.inf)
        backpointers = []
        for item in items:
            path_costs = costs[:, None] + self.matrix(item)
            backpointers.append(path_costs.argmin(axis=0))
            costs = path_costs.min(axis=0)
        path = [
            (
                int((costs + self._ending_costs).argmin())
                if exit_state is None
                else exit_state
            )
        ]
        for predecessors in reversed(backpointers):
            path.append(int(predecessors[path[-1]]))
        return path[::-1]


def format_chats(
    conversations: DataFrame, chat: ChatFormat = ChatFormat(), part_turns: int = 256
) -> DataFrame:
    """Repair and render conversations given as rows of ``conv_id``, ``turn``, ``role``, ``text``.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are dropped.
    Null text is treated as empty, and no text is dropped or truncated. Rows with a null id form one
    conversation. Ties between repairs go to the one whose last turns have the roles listed first.
    Empty input returns no rows, and other columns are ignored.

    Returns:
        One row per ``conv_id`` and ``part`` of up to ``part_turns`` input turns. Concatenating the
        parts' ``text`` in order gives the conversation, and their ``cost`` sums to the minimum.
        ``turns`` lists each turn's ``role``, its ``edit`` (``kept``, ``relabelled``, ``merged``,
        ``relabelled and merged`` or ``inserted``) and the span of its text, for loss masks.
    """
    if part_turns < 2:
        raise ValueError("a part needs room for two turns")
    automaton = RoleAutomaton(chat)
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn").cast("bigint").alias("turn"),
        "role",
        coalesce("text", lit("")).alias("text"),
    )
    key = struct(col("conv_id").cast("bigint").alias("conv_id"))
    turns = conversations.select(key.alias("key"), turn.alias("item"))
    long_chats = materialize_as_table(
        turns.groupBy("key").count().filter(col("count") > part_turns)
    )
    num_long_chats, max_turns = long_chats.agg(count("*"), F.max("count")).first()
    with_counts = turns.join(
        prepare_lookup_table(CountedFrame(long_chats, num_long_chats)), "key", "left"
    )
    short_chats = _collect_items_by_part(
        with_counts.filter("count IS NULL").withColumn("part", lit(0).cast("bigint"))
    )
    parts = _with_boundary_states(short_chats, 1, automaton, part_turns)
    if num_long_chats:
        distinct_turns = (
            with_counts.filter("count IS NOT NULL").select("key", "item").distinct()
        )
        numbered = with_running_aggregates(
            distinct_turns, "key", ["item"], place=sum_before(lit(1))
        )
        long_parts = materialize_as_table(
            _collect_items_by_part(
                numbered.withColumn("part", expr(f"place div {part_turns}"))
            )
        )
        parts = parts.unionByName(
            _with_boundary_states(
                long_parts, -(-max_turns // part_turns), automaton, part_turns
            )
        )
    return flat_map_rows(
        parts, lambda part: [_render_part(part, automaton)], _RESULT_SCHEMA
    )


def _collect_items_by_part(items: DataFrame) -> DataFrame:
    return items.groupBy("key", "part").agg(
        sort_array(collect_set("item")).alias("items")
    )


def _with_boundary_states(
    parts: DataFrame, max_parts: int, automaton: RoleAutomaton, fan_in: int
) -> DataFrame:
    """Add each part's ``entry`` and ``leave`` states under the minimum-cost repair."""
    if max_parts == 1:
        return parts.withColumns({"entry": lit(0), "leave": lit(None).cast("int")})

    def reduce_part(part: dict) -> Iterator[dict]:
        item = {"part": part["part"], "costs": automaton.product(part["items"]).ravel()}
        yield {"key": part["key"], "part": part["part"] // fan_in, "item": item}

    def resolve_boundaries(group: dict) -> Iterator[dict]:
        entry_states = automaton.cheapest_path(
            group["items"], group["entry"], group["leave"]
        )[:-1]
        exit_states = [*entry_states[1:], group["leave"]]
        for item, entry_state, exit_state in zip(
            group["items"], entry_states, exit_states, strict=True
        ):
            yield {
                "key": group["key"],
                "part": item["part"],
                "entry": entry_state,
                "leave": exit_state,
            }

    schema = (
        f"{_KEY_SCHEMA}, part bigint, item struct<part: bigint, costs: array<double>>"
    )
    groups = _collect_items_by_part(flat_map_rows(parts, reduce_part, schema))
    groups = _with_boundary_states(groups, -(-max_parts // fan_in), automaton, fan_in)
    boundaries = flat_map_rows(
        groups, resolve_boundaries, f"{_KEY_SCHEMA}, part bigint, entry int, leave int"
    )
    return parts.join(boundaries, ["key", "part"])


def _render_part(part: dict, automaton: RoleAutomaton) -> dict:
    """Repair and render a part. Closing a turn is deferred to the next, which may merge into it."""
    chat, items = automaton.chat, part["items"]
    path = automaton.cheapest_path(items, part["entry"], part["leave"])
    steps = zip(items, pairwise(path), strict=True)
    cost = sum(automaton.matrix(item)[step] for item, step in steps)
    states = [automaton.states[state] for state in path]
    empty_turn = {"turn": None, "role": None, "text": ""}
    repaired = []
    for item, (prev_role, role) in zip(items, pairwise(states), strict=True):
        edits = ["relabelled"] * (automaton.role_of(item["role"]) != role)
        if automaton.merges(prev_role, role):
            edits.append("merged")
        else:
            repaired += [
                (empty_turn, filler, ["inserted"])
                for filler in automaton.fillers(prev_role, role)
            ]
        repaired.append((item, role, edits or ["kept"]))
    if part["leave"] is None:
        ending = automaton.ending(states[-1])
        repaired += [(empty_turn, filler, ["inserted"]) for filler in ending]
        cost += chat.insert_cost * len(ending)

    marker_pattern = re.compile("|".join(map(re.escape, chat.markers)) or r"(?!)")
    text = ""
    turns = []
    is_open = states[0] != START_STATE
    for item, role, edits in repaired:
        opening = chat.closing * is_open + chat.opening.format(role=role)
        text += chat.joiner if "merged" in edits else opening
        start, is_open = len(text), True
        text += marker_pattern.sub(
            lambda match: f"{match[0][0]} {match[0][1:]}", item["text"]
        )
        turns.append(
            (item["turn"], item["role"], role, " and ".join(edits), start, len(text))
        )
    text += chat.closing * (part["leave"] is None)
    return part["key"] | {
        "part": part["part"],
        "text": text,
        "cost": float(cost),
        "turns": turns,
    }
