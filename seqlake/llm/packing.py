"""Pack tokenized documents into training sequences of a fixed length.

Only how many pieces there are of each length matters for the packing itself, and a length is
at most the sequence length. The plan is therefore made from a table of counts, which stays as
small for a thousand billion pieces as for a thousand. It first fixes sets of lengths that no
other set with the same largest piece can beat (the dominance rule of Martello and Toth) and
then puts what is left into the fullest sequence with room. Spark numbers the pieces of each
length and looks up where the plan puts that number.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seqlake.llm.numbering import numbered
from seqlake.session import materialize, read_table

SEQUENCE_TOKENS = 1024
#: The id that ends every document.
END_ID = 2
VOCABULARY = "byte_bpe_50k.json"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: How text is split before merges apply, as published with this kind of vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Length of a run of white space from which the fast tokenizer may run out of stack.
LONG_SPACE = 50_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")


class Vocabulary(NamedTuple):
    """A fast tokenizer, and the file to read a slower one from for texts with endless white space."""

    fast: tiktoken.Encoding
    path: str


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary file.

    The file writes each byte as a printable character: printable Latin-1 characters stand for
    themselves, the other bytes for the characters from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in stored["model"]["vocab"].items() if token not in special}
    return Vocabulary(tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), path)


def token_ids(text: str | None, vocabulary: Vocabulary) -> np.ndarray:
    """The ids of a text of any length and the end id; a null text counts as empty."""
    text = text or ""
    if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
        ids = _tokenizer(vocabulary.path).encode(text, add_special_tokens=False).ids
    else:
        ids = vocabulary.fast.encode_to_numpy(text, allowed_special="all")
    return np.append(np.asarray(ids, np.uint32), np.uint32(END_ID)).astype("<u4", copy=False)


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece of ``n`` ids: only the first may be shorter than capacity."""
    first = n % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, n, capacity))]


def cut_documents(documents: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize each document and cut it into pieces of at most ``capacity`` ids."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(vocabulary_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = token_ids(text.as_py(), vocabulary)
                rows += [(doc_id, i, start, n, zlib.crc32(ids[start : start + n].tobytes())) for i, (start, n) in enumerate(cut(len(ids), capacity))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else ([] for _ in kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def _dominant_partner(left: list[int], lengths: list[int], largest: int, capacity: int) -> int | None:
    """The piece that, put beside ``largest``, makes a set which dominates every other one.

    0 stands for no partner, None for no dominating set. ``lengths`` lists those still present.
    """
    room = capacity - largest
    left[largest] -= 1
    try:
        fits = [x for x in lengths[: bisect_right(lengths, room)] if left[x]]
        if not fits:
            return 0
        partner = fits[-1]
        smallest = [x for x in fits[:3] for _ in range(min(3, left[x]))][:3]
        if partner == room or len(smallest) < 2 or smallest[0] + smallest[1] > room:
            return partner
        if len(smallest) == 3 and sum(smallest) <= room:
            return None
        for x in fits:  # two more may fit, never three: any such two must fit in the partner's place
            other = fits[max(0, bisect_right(fits, room - x) - 1)]
            if other + x <= room and (other != x or left[x] > 1) and other + x > partner:
                return None
            if other == x and left[x] == 1 and (i := bisect_left(fits, x)) and fits[i - 1] + x > partner:
                return None
        return partner
    finally:
        left[largest] += 1


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, list[tuple[int, int]]]]:
    """Pack ``counts`` (pieces of each length) into sequences of at most ``capacity`` ids.

    Returns groups of equal sequences: how many, and (length, times) of what each one holds.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    left = [0] * (capacity + 1)
    for length, n in counts.items():
        left[length] = n
    groups: list[tuple[int, list[tuple[int, int]]]] = []
    fixed = True
    while fixed:
        fixed = False
        for largest in range(capacity, 0, -1):
            while left[largest]:
                lengths = [x for x in range(1, largest + 1) if left[x]]
                partner = _dominant_partner(left, lengths, largest, capacity)
                if partner is None:
                    break
                n = left[largest] if not partner else left[largest] // 2 if partner == largest else min(left[largest], left[partner])
                groups.append((n, [(largest, 1 + (partner == largest))] + [(partner, 1)] * (0 < partner < largest)))
                left[largest] -= n
                if partner:
                    left[partner] -= n
                fixed = True

    rooms: list[int] = []
    opened: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}

    def keep(room: int, n: int, held: list[tuple[int, int]]) -> None:
        if n:
            if not opened.setdefault(room, []):
                insort(rooms, room)
            opened[room].append((n, held))

    for length in range(capacity, 0, -1):
        n = left[length]
        while n:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                bins, held = opened[room].pop()
                if not opened[room]:
                    rooms.pop(at)
            else:
                room, bins, held = capacity, n, []
            times = room // length
            full = min(bins, n // times)
            n -= full * times
            keep(room - times * length, full, [*held, (length, times)])
            if full < bins and n:
                keep(room - n * length, 1, [*held, (length, n)])
                full, n = full + 1, 0
            if held:
                keep(room, bins - full, held)
    return groups + [group for held in opened.values() for group in held]


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which must be saved rows with a length column."""
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # one row a length at most
    runs, used, sequence = [], dict.fromkeys(counts, 0), 0
    for bins, held in plan_sequences(counts, capacity):
        offset = 0
        for length, times in held:
            runs.append((length, used[length], times, sequence, offset))
            used[length] += bins * times
            offset += length * times
        sequence += bins
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    keys = (table[:, 0] << 48) + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = table[np.searchsorted(keys, (length.to_numpy() << 48) + number.to_numpy(), side="right") - 1]
        along, times = number.to_numpy() - run[:, 1], run[:, 2]
        return pd.DataFrame({"sequence_id": run[:, 3] + along // times, "offset": run[:, 4] + along % times * run[:, 0]})

    found = numbered(pieces, "length", ["doc_id", "piece", "ids_crc32"], "_number").withColumn("_at", place("length", "_number"))
    return found.select(*pieces.columns, "_at.sequence_id", "_at.offset")


def pack_documents(documents: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` ids; one row for each piece.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. Empty and null texts
    have one piece, the end id. A table without rows gives none.
    """
    return place_pieces(materialize(cut_documents(documents, vocabulary_path, capacity), "pieces"), capacity)


def training_sequences(documents: DataFrame, placed: DataFrame, vocabulary_path: str) -> DataFrame:
    """The ids of each packed sequence, from documents whose ids are unique and their placing."""

    @F.pandas_udf("array<int>")
    def ids(text: pd.Series, start: pd.Series, length: pd.Series) -> pd.Series:
        vocabulary = load_vocabulary(vocabulary_path)
        return pd.Series([token_ids(t, vocabulary)[s : s + n].astype(np.int32) for t, s, n in zip(text, start, length)])

    parts = placed.join(documents.select("doc_id", "text"), "doc_id").select("sequence_id", "offset", ids("text", "start", "length").alias("ids"))
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most as many as a sequence has ids
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda part: part["ids"])).alias("ids"))


def packed_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences, tokenized with the vocabulary in the folder TOKENIZER_DIR."""
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
