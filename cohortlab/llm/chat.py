"""Chat transcripts with legal turns: the cheapest repair, then the rendered text.

A legal chat is an optional system turn, then user and assistant turns in
alternation, the last by the assistant.  A turn may be kept, given another
role, or merged into the turn before it, and an empty turn may be inserted.
Dynamic programming over the last legal role finds the cheapest way.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Which roles may follow a role; None is the start.
FOLLOWS = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
LAST = "assistant"
MERGE_COST, INSERT_COST, RELABEL_COST, UNKNOWN_COST = 1.0, 1.5, 2.0, 0.5
TEMPLATE = "<|{role}|>\n{text}\n<|end|>\n"


def repair(roles: list[str | None]) -> tuple[float, list[tuple[str, int | None, bool]]]:
    """Cost and steps of the cheapest legal chat; a step is (role, turn or None if inserted, merged).

    Equal costs are settled by the order in which the steps are tried.  No turns: no steps.
    """

    def inserted(states: dict) -> dict:
        """Allow empty turns before the next one; two in a row always suffice."""
        for _ in range(2):
            for role, (cost, path) in list(states.items()):
                for new in FOLLOWS[role]:
                    if new != "system" and cost + INSERT_COST < states.get(new, (float("inf"),))[0]:
                        states[new] = (cost + INSERT_COST, (path, (new, None, False)))
        return states

    states: dict = {None: (0.0, None)}
    for turn, own in enumerate(roles):
        after: dict = {}
        for role, (cost, path) in inserted(states).items():
            for new, merged in [(r, False) for r in FOLLOWS[role]] + ([(role, True)] if role else []):
                price = MERGE_COST * merged
                if new != own:
                    price += RELABEL_COST if own in ROLES else UNKNOWN_COST
                if cost + price < after.get(new, (float("inf"),))[0]:
                    after[new] = (cost + price, (path, (new, turn, merged)))
        states = after
    if not roles:
        return 0.0, []
    cost, path = inserted(states)[LAST]
    steps = []
    while path:
        path, step = path
        steps.append(step)
    return cost, steps[::-1]


def formatted_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                    text_col: str = "text", template: str = TEMPLATE) -> DataFrame:
    """One legal, rendered chat per conversation: (id, n_turns, cost, roles, chat).

    Roles count without case and outer spaces; a null or unknown role takes
    whichever legal role is cheapest.  Turns are ordered by number, then role
    and text; a null number comes first.  A repeated row counts once.  A null
    text is empty.  A row without a conversation id is a conversation of its own.
    A conversation is one row, since its chat is.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                        F.lower(F.trim(role_col)).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    alone = F.when(F.col("id").isNull(), F.struct("turn", "role", "text")).alias("alone")
    chats = rows.distinct().groupBy("id", alone).agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce("turn", F.lit(-(1 << 62))).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        "text"))).alias("turns"))

    @F.arrow_udf("struct<n_turns: int, cost: double, roles: array<string>, chat: string>")
    def rendered(conversations: pa.Array) -> pa.Array:
        out = []
        for conversation in conversations.to_pylist():
            cost, steps = repair([t["role"] for t in conversation])
            legal: list[tuple[str, list[str]]] = []
            for role, turn, merged in steps:
                if not merged:
                    legal.append((role, []))
                if turn is not None:
                    legal[-1][1].append(conversation[turn]["text"])
            out.append({"n_turns": len(legal), "cost": cost, "roles": [role for role, _ in legal],
                        "chat": "".join(template.format(role=role, text="\n".join(texts)) for role, texts in legal)})
        return pa.array(out, pa.struct([("n_turns", pa.int32()), ("cost", pa.float64()),
                                        ("roles", pa.list_(pa.string())), ("chat", pa.string())]))

    return chats.select(F.col("id").alias(id_col), rendered("turns").alias("r")).select(id_col, "r.*")
