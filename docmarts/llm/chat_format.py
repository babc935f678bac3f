"""Repairs the roles of conversations at least cost and renders them for training.

A legal conversation may open with a system turn, then user and assistant
alternate, and an assistant turn ends it.  Dynamic programming over these
states chooses for every turn whether to keep, merge or relabel it and where
to insert empty turns.

A stretch of turns acts on the costs of the states as a small matrix, and the
matrices of consecutive stretches combine.  So turns are dealt out in order
over tasks, and a conversation of any length may span several of them.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmarts.session import saved

ROLES = ["system", "user", "assistant"]
START, SYSTEM, USER, ASSISTANT = range(4)
UNKNOWN = 0
#: Costs: a turn that continues the one before, an empty turn put in, another role, a role for a turn without one.
MERGE, INSERT, RELABEL, NAME = 1, 2, 3, 1
NEVER = 1e6
OPEN, CLOSE = "<|{}|>\n", "<|end|>\n"
ROWS = 50_000

#: Empty turns needed between two states before the second may follow; None: not allowed.
BETWEEN = {(START, SYSTEM): [], (START, USER): [], (START, ASSISTANT): [USER], (SYSTEM, USER): [],
           (SYSTEM, ASSISTANT): [USER], (USER, ASSISTANT): [], (ASSISTANT, USER): []}
ENDING = {START: [], SYSTEM: [USER, ASSISTANT], USER: [ASSISTANT], ASSISTANT: []}


def turn_cost(role: int, before: int, now: int) -> float:
    """Cost of a turn given as ``role`` (0: unknown) to become ``now`` after state ``before``."""
    if now == START:
        return NEVER
    label = 0 if role == now else NAME if role == UNKNOWN else RELABEL
    if before == now:
        return label + MERGE
    return label + INSERT * len(BETWEEN[before, now]) if (before, now) in BETWEEN else NEVER


COSTS = np.array([[[turn_cost(r, s, t) for t in range(4)] for s in range(4)] for r in range(4)])


def stretch(roles: np.ndarray) -> np.ndarray:
    """Least cost from each state before a stretch of turns to each state after it."""
    total = np.where(np.eye(4, dtype=bool), 0.0, NEVER)
    for role in roles:
        total = np.minimum((total[:, :, None] + COSTS[role][None]).min(axis=1), NEVER)
    return total


def path(roles: np.ndarray, entry: int, end: np.ndarray) -> list[int]:
    """States after each turn on a cheapest way from ``entry``; ``end`` adds a cost to each last state."""
    cost, back = np.full(4, NEVER), []
    cost[entry] = 0
    for role in roles:
        options = cost[:, None] + COSTS[role]
        back.append(options.argmin(axis=0))
        cost = options.min(axis=0)
    states = [int((cost + end).argmin())]
    for step in back[:0:-1]:
        states.append(int(step[states[-1]]))
    return states[::-1]


END_COST = np.array([INSERT * len(ENDING[s]) for s in range(4)], float)


def _stretches(part: pa.Table) -> list[tuple[int | None, int, int]]:
    """(conv_id, start, end) of the runs of rows of one conversation in a sorted part."""
    ids = part["conv_id"].to_pylist()
    cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
    return [(ids[a], a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def _ends(part: pa.Table) -> pa.Table:
    """Matrices of the first and last stretch of a part, the ones that may go on elsewhere."""
    part = part.sort_by("nth")
    roles = part["role"].to_numpy()
    found = _stretches(part)
    found = [found[0], *found[-1:]] if len(found) > 1 else found
    return pa.table([pa.array([part["part"][0].as_py()] * len(found), pa.int32()), pa.array([f[0] for f in found], pa.int64()),
                     pa.array([stretch(roles[a:b]).ravel() for _, a, b in found], pa.list_(pa.float64()))],
                    names=["part", "conv_id", "costs"])


def crossings(ends: list) -> dict[tuple[int, int | None], tuple[int, int]]:
    """States at both ends of each stretch of the conversations that span several parts."""
    spans = defaultdict(list)
    for row in sorted(ends, key=lambda r: r.part):
        spans[row.conv_id].append((row.part, np.array(row.costs).reshape(4, 4)))
    found = {}
    for conv_id, parts in spans.items():
        if len(parts) == 1:
            continue
        ahead = [END_COST]
        for _, costs in reversed(parts):
            ahead.append((costs + ahead[-1]).min(axis=1))
        state = START
        for (part, costs), rest in zip(parts, ahead[-2::-1]):
            after = int((costs[state] + rest).argmin())
            found[part, conv_id] = state, after
            state = after
        found[parts[-1][0], conv_id] = found[parts[-1][0], conv_id][0], -1 - state
    return found


def _render(before: int, now: int, text: str, last: bool) -> str:
    """What a turn adds to its conversation, with closing marks and empty turns around it."""
    if before == now:
        shown = "\n" + text
    else:
        shown = CLOSE if before != START else ""
        for role in BETWEEN[before, now]:
            shown += OPEN.format(ROLES[role - 1]) + CLOSE
        shown += OPEN.format(ROLES[now - 1]) + text
    if last:
        shown += CLOSE + "".join(OPEN.format(ROLES[role - 1]) + CLOSE for role in ENDING[now])
    return shown


def repaired(turns: DataFrame, rows: int = ROWS) -> DataFrame:
    """Every turn with the role it gets and its share of the rendered conversation.

    ``turns`` has conv_id, turn, role and text.  Returns conv_id, turn, part and
    nth (whose order is that of the turns), role (as given), new_role, action
    (keep, merge, relabel, or insert where empty turns go before it) and
    rendered; the rendered texts of a conversation in order, end to end, are
    the whole.  A very long conversation thus never has to fit one cell.
    Roles are read without case and outer spaces; null and others count as
    unknown and get the role that costs least.  Null text counts as empty.
    Turns with equal numbers go by role and text; rows without conv_id form one
    conversation.
    """
    role = F.lower(F.trim("role"))
    known = F.coalesce(*(F.when(role == r, F.lit(i)) for i, r in enumerate(ROLES, 1)), F.lit(UNKNOWN))
    order = ["conv_id", "turn", "given", F.xxhash64("text"), "tie"]
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.col("role").alias("given"), known.alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                         F.monotonically_increasing_id().alias("tie"))
    parts = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-turns.count() // rows))
    dealt = saved(turns.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("tie")
                  .withColumn("part", F.spark_partition_id()).withColumn("nth", F.monotonically_increasing_id()), "chat-turns")
    ends = dealt.select("part", "nth", "conv_id", "role").groupBy("part") \
        .applyInArrow(_ends, "part int, conv_id long, costs array<double>")
    known_ends = crossings(ends.collect())  # two rows for each part at most

    def run(part: pa.Table) -> pa.Table:
        part = part.sort_by("nth")
        number, roles, texts = part["part"][0].as_py(), part["role"].to_numpy(), part["text"].to_pylist()
        new, actions, shown = [], [], []
        for conv_id, a, b in _stretches(part):
            entry, after = known_ends.get((number, conv_id), (START, None))
            last = after is None or after < 0
            end = END_COST if after is None else np.where(np.arange(4) == (-1 - after if last else after), 0, NEVER)
            states = path(roles[a:b], entry, end)
            for i, (before, now) in enumerate(zip([entry, *states], states), a):
                new.append(ROLES[now - 1])
                actions.append("merge" if before == now else "relabel" if roles[i] != now
                               else "insert" if BETWEEN[before, now] else "keep")
                shown.append(_render(before, now, texts[i], last and i == b - 1))
        return pa.table([part["conv_id"], part["turn"], part["part"], part["nth"], part["given"], pa.array(new, pa.string()),
                         pa.array(actions, pa.string()), pa.array(shown, pa.string())],
                        names=["conv_id", "turn", "part", "nth", "role", "new_role", "action", "rendered"])

    return dealt.groupBy("part").applyInArrow(
        run, "conv_id long, turn long, part int, nth long, role string, new_role string, action string, rendered string")


def training_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    """All conversations with legal turns, rendered turn by turn."""
    return repaired(spark.read.parquet(f"{source_dir}/conversations.parquet"))
