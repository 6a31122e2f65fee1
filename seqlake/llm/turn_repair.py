"""Mend conversations whose turns are missing, repeated, cut off or out of order, at least cost.

A mended conversation has an optional system turn and then user and assistant turns by turns. What
the rest of a conversation costs depends only on the role that stands before it, so a vector of
four costs says all. Less their least one, only a few different vectors exist. For each of them and
each block of three turns, tables hold the vector before the block. A conversation is
read from its end, a block at a time, and then traced from its start, where each block is opened
again from the vector behind it. Reading the trace forwards settles ties by the first letter.

Long conversations are cut into segments. Each is summed up for every vector and role that may
come from its neighbours, so segments are worked on side by side and only their sums meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlake.session import materialize

#: Costs of one edit, and of a truncated turn that stays.
INSERT, RENAME, DELETE, TRUNCATED = 3, 3, 4, 3
#: Roles by number; 0 stands for any other role, and for the start of a conversation.
ROLES = ["", "system", "user", "assistant"]
#: The role that may follow each of them. At the start, a system turn may stand too.
FOLLOWS = [2, 2, 3, 2]
#: What the end of a conversation costs after each role: missing turns.
AT_END = (0, 2 * INSERT, INSERT, 0)
#: A turn's code: its role, plus 4 if it is truncated, plus 8 if it has to go.
CODES = 16
#: Turns looked up at once.
BLOCK = 3
#: Binary logarithm of the most turns in a segment.
SEGMENT_BITS = 12

#: All white space between the words of a text.
SPACE = r"\x20\x09-\x0D"


class Tables(NamedTuple):
    """By vector and code: the vector before the turn, and by role the edits and the role after it."""

    before: np.ndarray
    edits: list
    after: np.ndarray
    #: By vector and block of codes: the vector before the block.
    blocks: np.ndarray


def _turn(rest: tuple, code: int) -> tuple[tuple, list[str], list[int]]:
    """Least costs before a turn, by the role before it, with the first of the cheapest edits."""
    role, stays = code & 3, TRUNCATED if code & 4 else 0
    own = []
    for last in range(4):
        options = {"D": (DELETE + rest[last], last)}
        if code < 8:
            options["R"] = (RENAME + stays + rest[FOLLOWS[last]], FOLLOWS[last])
            if role and (role == FOLLOWS[last] or (last, role) == (0, 1)):
                options["K"] = (stays + rest[role], role)
        own.append(options)
    costs = [min(options.values())[0] for options in own]
    for _ in ROLES:
        costs = [min(cost, INSERT + costs[FOLLOWS[last]]) for last, cost in enumerate(costs)]
    edits, ends = [], []
    for last in range(4):
        letters = ""
        while not letters or letters[-1] == "I":
            options = own[last] | {"I": (INSERT + costs[FOLLOWS[last]], FOLLOWS[last])}
            letter = min(letter for letter, (cost, _) in options.items() if cost == costs[last])
            letters, last = letters + letter, options[letter][1]
        edits.append(letters)
        ends.append(last)
    return tuple(costs), edits, ends


@cache
def tables() -> Tables:
    """All vectors that can occur, found from the one at the end of a conversation, number 0."""
    numbers, before, edits, after = {AT_END: 0}, [], [], []
    for rest in (waiting := [AT_END]):
        turns = [_turn(rest, code) for code in range(CODES)]
        for costs, _, _ in turns:
            reduced = tuple(cost - min(costs) for cost in costs)
            if reduced not in numbers:
                numbers[reduced] = len(numbers)
                waiting.append(reduced)
        before.append([numbers[tuple(cost - min(costs) for cost in costs)] for costs, _, _ in turns])
        edits.append([turn[1] for turn in turns])
        after.append([turn[2] for turn in turns])
    before = np.array(before, np.uint8)
    blocks = before
    for _ in range(BLOCK - 1):  # the codes of a block are the digits of its number
        blocks = before[blocks].swapaxes(1, 2).reshape(len(before), -1)
    return Tables(before, edits, np.array(after, np.uint8), blocks)


def _block_numbers(codes: np.ndarray) -> np.ndarray:
    """Numbers of the whole blocks that end where the codes end, in order."""
    whole = codes[len(codes) % BLOCK :].reshape(-1, BLOCK)
    return whole @ (CODES ** np.arange(BLOCK)[::-1])


def vectors_behind(codes: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The vector before all turns, and those behind each turn, given the one behind the last.

    Blocks are looked up from the last to the first, and then each is opened from its end.
    """
    look = tables()
    ends = []
    for block in _block_numbers(codes)[::-1]:
        ends.append(vector)
        vector = look.blocks[vector, block]
    behind = [vector] * len(codes)
    for at in range(len(codes) % BLOCK - 1, -1, -1):
        behind[at] = vector
        vector = look.before[vector, codes[at]]
    for k, end in enumerate(ends):
        for at in range(len(codes) - BLOCK * k - 1, len(codes) - BLOCK * (k + 1) - 1, -1):
            behind[at] = end
            end = look.before[end, codes[at]]
    return vector, behind


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each segment, by the vector behind it: the vector before it, and by role the last role."""
    look = tables()
    for batch in batches:
        vectors, lasts = [], []
        for codes in batch.column("codes"):
            codes = np.frombuffer(codes.as_py(), np.uint8)
            vector, behind = vectors_behind(codes, np.arange(len(look.before), dtype=np.uint8))
            last = np.tile(np.arange(4, dtype=np.uint8), (len(vector), 1))
            for code, rest in zip(codes, behind):
                last = look.after[rest[:, None], code, last]
            vectors.append(vector.tobytes())
            lasts.append(last.tobytes())
        yield pa.record_batch([batch.column("conv_id"), batch.column("segment"), pa.array(vectors, pa.binary()), pa.array(lasts, pa.binary()), batch.column("role")], ["conv_id", "segment", "vectors", "lasts", "role"])


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What meets each segment: the vector behind it, the role kept before it and the role before it."""

    def meet(held: list[dict]) -> list[tuple]:
        behind, last, role, out = [0], 0, -1, []
        for row in held[:0:-1]:
            behind.append(row["vectors"][behind[-1]])
        for row, vector in zip(held, reversed(behind)):
            out.append((row["conv_id"], row["segment"], vector, last, role, row is held[-1]))
            last, role = row["lasts"][4 * vector + last], row["role"]
        return out

    held: list[dict] = []
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if held and held[0]["conv_id"] != row["conv_id"]:
                out += meet(held)
                held = []
            held.append(row)
        yield _batch(out, CHAINED)
    if held:
        yield _batch(meet(held), CHAINED)


CHAINED = {"conv_id": pa.int64(), "segment": pa.int64(), "vector": pa.int32(), "last": pa.int32(), "previous": pa.int32(), "ends": pa.bool_()}
EDITED = {"place": pa.int64(), "illegal": pa.int32(), "steps": pa.list_(pa.struct({"edit": pa.string(), "role": pa.string()}))}


def _batch(rows: list[tuple], schema: dict) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, schema.values())], [*schema])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each turn, and whether its role may not follow the one before it."""
    look = tables()
    legal = {(1, 2), (2, 3), (3, 2)}
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            codes, last, previous = np.frombuffer(row["codes"], np.uint8), row["last"], row["previous"]
            _, behind = vectors_behind(codes, np.uint8(row["vector"]))
            for place, code, rest in zip(row["places"], codes.tolist(), behind):
                letters, role = look.edits[rest][code][last], code & 3
                if row["ends"] and place == row["places"][-1]:
                    letters += "I" * (AT_END[look.after[rest, code, last]] // INSERT)
                steps = []
                for letter in letters:
                    if letter in "IR":
                        last = FOLLOWS[last]
                    elif letter == "K":
                        last = role
                    steps.append({"edit": letter, "role": ROLES[last] if letter in "IR" else None})
                out.append((place, int(previous >= 0 and (previous, role) not in legal), steps))
                previous = role
        yield _batch(out, EDITED)


def _faults(text: Column, repeated: Column) -> Column:
    """The first fault of a turn, if it has one."""
    return (
        F.when(~text.rlike(f"[^{SPACE}]"), "blank").when(repeated, "duplicate").when(~text.rlike(rf"[.!?][{SPACE}]*\z"), "truncated")
    )


def edit_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation in order, each with its fault and the edits that mend it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Nulls in role and text
    count as one space, and rows with a null conv_id are one conversation. Turns are in the order of
    turn, null first, then role and text. Returns conv_id, place (rising within a conversation),
    turn, role, text, fault (blank, duplicate, truncated or null), illegal (1 if the role may not
    follow that of the turn before) and steps: edits of this turn and of those inserted beside it,
    as letters with the new role. K keeps, R gives another role, D deletes, I inserts an empty turn.
    Blank and repeated turns are always deleted. An empty table gives no rows.

    No task holds a whole conversation: its turns are dealt out by their order.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    order = [F.asc_nulls_first(name) for name in ("conv_id", "turn", "role", "text")]
    ordered = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*order, "_row").sortWithinPartitions(*order, "_row").drop("_row")
    ordered = materialize(ordered.withColumn("place", F.monotonically_increasing_id()), "turns")

    said = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    first = ordered.groupBy("conv_id", said.alias("said")).agg(F.min("place").alias("place")).select("place", F.lit(False).alias("repeated"))
    role = F.coalesce(*(F.when(F.col("role").startswith(name[0]), number) for number, name in enumerate(ROLES) if name), F.lit(0))
    checked = ordered.join(first, "place", "left").select("conv_id", "place", role.alias("role"), _faults(F.col("text"), F.col("repeated").isNull()).alias("fault"))
    code = F.col("role") + F.when(F.col("fault") == "truncated", 4).when(F.col("fault").isNotNull(), 8).otherwise(0)
    checked = materialize(checked.withColumn("code", code), "faults")

    segment = F.shiftright("place", SEGMENT_BITS).alias("segment")
    listed = checked.groupBy("conv_id", segment).agg(F.array_sort(F.collect_list(F.struct("place", "code"))).alias("turns"))
    codes = F.unhex(F.array_join(F.transform("turns", lambda x: F.lpad(F.hex(x["code"]), 2, F.lit("0"))), ""))
    segments = materialize(listed.select("conv_id", "segment", F.col("turns.place").alias("places"), codes.alias("codes"), F.element_at("turns.code", -1).bitwiseAND(3).alias("role")), "segments")
    sums = segments.select("conv_id", "segment", "codes", "role").mapInArrow(_sums, "conv_id long, segment long, vectors binary, lasts binary, role int")
    met = sums.repartition("conv_id").sortWithinPartitions("conv_id", "segment").mapInArrow(_chained, "conv_id long, segment long, vector int, last int, previous int, ends boolean")
    both = segments.drop("role").withColumnsRenamed({"conv_id": "_conv", "segment": "_segment"}).join(met, F.col("_conv").eqNullSafe(F.col("conv_id")) & (F.col("_segment") == F.col("segment")))
    edited = both.select("codes", "places", "vector", "last", "previous", "ends").mapInArrow(_edited, "place long, illegal int, steps array<struct<edit string, role string>>")
    return ordered.join(checked.select("place", "fault"), "place").join(edited, "place").select("conv_id", "place", "turn", "role", "text", "fault", "illegal", "steps")


def mended(edited: DataFrame) -> DataFrame:
    """The edits one by one, from :func:`edit_turns`: conv_id, place, step, edit, role and text.

    Without the deleted rows (edit D), these are the turns of the mended conversations.
    """
    steps = edited.select("conv_id", "place", "role", "text", F.posexplode("steps").alias("step", "made"))
    text = F.when(F.col("made.edit") == "I", "").otherwise(F.col("text"))
    return steps.select("conv_id", "place", "step", "made.edit", F.coalesce("made.role", "role").alias("role"), text.alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits and a digest of what is left, for conversations that come one after another."""
    schema = {"conv_id": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}
    held, letters, digest, lines = None, [], sha256(), 0
    for batch in batches:
        out = []
        for conv_id, edit, line in zip(*(column.to_pylist() for column in batch.columns)):
            if letters and conv_id != held:
                out.append((held, "".join(letters), digest.hexdigest()))
                letters, digest, lines = [], sha256(), 0
            held = conv_id
            letters.append(edit)
            if edit != "D":
                digest.update((b"\n" if lines else b"") + line.encode())
                lines += 1
        yield _batch(out, schema)
    if letters:
        yield _batch([(held, "".join(letters), digest.hexdigest())], schema)


def report(turns: DataFrame) -> DataFrame:
    """One row for each conversation with what was wrong, what mending costs and how it ends.

    Returns conv_id; gaps, the turn numbers missing between the least and the greatest; blank,
    duplicate, truncated and illegal, counted by turn; cost; audit, the letters of all edits; and
    repaired_sha256, of the lines ``role:text``. Texts pass through one after another, so a
    conversation may be longer than memory.
    """
    edited = materialize(edit_turns(turns), "edited")
    letters = F.col("steps.edit")
    stays = F.when((F.col("fault") == "truncated") & ~F.array_contains(letters, "D"), TRUNCATED).otherwise(0)
    price = F.aggregate(letters, F.lit(0), lambda cost, x: cost + F.when(x == "D", DELETE).when(x == "I", INSERT).when(x == "R", RENAME).otherwise(0))
    counts = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    sums = edited.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"), *counts, F.sum("illegal").alias("illegal"), F.sum(price + stays).alias("cost")
    )
    lines = mended(edited).repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "edit", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = lines.mapInArrow(_digests, "conv_id long, audit string, repaired_sha256 string").withColumnRenamed("conv_id", "_conv")
    return sums.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
