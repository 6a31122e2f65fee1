"""Word hashing over whole Arrow batches of text, used by the corpus operators.

A batch of strings is one run of UTF-8 bytes with offsets, so words of all its texts are found
and hashed by a few numpy passes instead of a Python loop over words. Batches are cut into
slices of about a megabyte first: a slice holds at least one whole text, never a part of one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; numpy needs about 60 times as much for a moment.
SLICE_BYTES = 1_000_000

#: Byte ranges up to this length are hashed eight bytes at a time for all ranges together.
_SHORT = 64
#: Keeps the first n of eight bytes.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of several texts: byte range, 64-bit hash, and where each text's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows whose texts have about ``limit`` bytes together."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(sizes.astype(np.int64)) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets between them; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
    size = end - start
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix(eights[start] & _FIRST[np.minimum(size, 8)]) + size.astype(np.uint64)
    for at in range(8, _SHORT, 8):
        more = np.flatnonzero(size > at)
        if not len(more):
            break
        hashes[more] = mix(hashes[more] * np.uint64(3) + (eights[start[more] + at] & _FIRST[np.minimum(size[more] - at, 8)]))
    for i in np.flatnonzero(size > _SHORT):
        hashes[i] = int.from_bytes(hashlib.blake2b(data[start[i] : end[i]].tobytes(), digest_size=8).digest())
    return hashes


def words(texts: pa.Array) -> Words:
    """Words of every text: runs of bytes other than ASCII white space, A-Z lower-cased."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = inside[1:-1][edge]
    ends[edge - 1] = inside[1:-1][edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, range_hashes(data, start, end), np.searchsorted(start, offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def runs(found: Words, width: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """A hash of each run of ``width`` words, and where each text's runs begin and end.

    A text with fewer words has one run, of its whole sequence; a text without words has none.
    Runs that begin in one text and end in the next belong to none.
    """
    hashes = np.zeros(len(found.hash), np.uint64)
    for k in range(width):
        hashes[: len(hashes) - k] += found.hash[k:] * np.uint64(2 * k + 3) ** np.uint64(9)
    hashes = mix(hashes)
    spans = []
    edges = found.first.tolist()
    for a, b in zip(edges, edges[1:]):
        if 0 < b - a < width:
            odd = np.arange(b - a, dtype=np.uint64) * np.uint64(2) + np.uint64(5)
            hashes[a] = mix((found.hash[a:b] * odd ** np.uint64(7)).sum(keepdims=True) + np.uint64(b - a))[0]
        spans.append((a, max(b - width, a) + 1 if b > a else a))
    return hashes, spans


def shingle_sets(found: Words, width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words."""
    hashes, spans = runs(found, width)
    return [distinct(hashes[a:b]) for a, b in spans]
