"""Score documents for toxicity after undoing disguised spelling.

A disguised word is read as the noisy copy of a plain one: letters become look-alike digits or
signs, are repeated, or are set apart. Every way to read it is a path through a lattice of
letters, and the path that is likeliest under a character model of the whole corpus is the
restored word (Viterbi decoding). A word with only plain letters has a single path and is taken
as it is. A logistic regression on words and word beginnings then scores the restored text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqlake.llm.quality import QualityModel, fit
from seqlake.llm.textarrays import Words, distinct, range_hashes, slices, text_bytes, words
from seqlake.llm.totals import totals
from seqlake.session import read_table

#: Labelled documents of each class to learn from; more are thinned by a hash of the id.
LABELLED_DOCUMENTS = 5_000
#: Toxic documents in which a word or beginning must occur, and how much likelier than in others.
LEAST_DOCUMENTS = 4
LEAST_RATIO = 6.0
#: Bytes in the word beginnings that are features beside whole words.
BEGINNINGS = (5, 6, 7)
PREDICTED_FROM = 0.7

#: Letters that a digit or sign may stand for.
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
#: Log-probabilities of the channel: a look-alike, a repeated letter, a sign between letters, words
#: run together.
DISGUISED, REPEATED, SET_APART, RUN_TOGETHER = -1.0, -0.5, -1.5, -4.0

#: 0 stands for anything between words, 27 for any letter outside a-z.
SYMBOLS = 28
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = 27
_LETTER = _SYMBOL > 0
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
#: Digits and signs that may stand for letters.
_ALIKE = np.zeros(256, bool)
_ALIKE[[ord(c) for c in LOOKS_LIKE]] = True


class ToxicityModel(NamedTuple):
    """Log-probabilities of each symbol after three others, and the weights of known features."""

    letters: np.ndarray
    features: np.ndarray
    regression: QualityModel


def _letter_counts(texts: pa.Array) -> np.ndarray:
    """How often each symbol follows each three others of its word."""
    data, offsets = text_bytes(texts)
    symbols = np.zeros(len(data) + len(texts) + 4, np.int64)
    symbols[np.arange(len(data)) + np.repeat(np.arange(len(texts)), np.diff(offsets)) + 3] = _SYMBOL[data]
    one = symbols[2:-1]
    two = np.where(one == 0, 0, symbols[1:-2])
    three = np.where(two == 0, 0, symbols[:-3])
    codes = ((three * SYMBOLS + two) * SYMBOLS + one) * SYMBOLS + symbols[3:]
    return np.bincount(codes[(one > 0) | (symbols[3:] > 0)], minlength=SYMBOLS**4)


def letter_model(documents: DataFrame) -> np.ndarray:
    """Log-probability of each symbol after each three others, from all documents.

    Longer histories lean on shorter ones where they are rare. The table has a fixed size.
    """
    counts = totals(documents, "text", SYMBOLS**4, np.int64, _letter_counts)
    share = np.full(SYMBOLS, 1 / SYMBOLS)
    for history in range(4):
        seen = counts.reshape(-1, SYMBOLS**history, SYMBOLS).sum(axis=0)
        before = np.tile(share.reshape(-1, SYMBOLS), (SYMBOLS if history else 1, 1))
        share = (seen + 5 * before) / (seen.sum(axis=1, keepdims=True) + 5)
    return np.log(share).astype(np.float32)


def restore(token: str, letters: np.ndarray) -> str:
    """The likeliest plain reading of a lower-case token; words it falls into are spaced.

    A path is its chance and its last letters, which point to those before them.
    """
    paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
    before = ""
    for sign in token:
        options = [(letter, DISGUISED) for letter in LOOKS_LIKE.get(sign, "")]
        if sign.isalpha():
            options.append((sign, 0.0))
        elif not sign.isdigit() and (before or not options):
            # Without a look-alike in front the word is plain, and plain words count anyway.
            options.append(("", SET_APART))
        if sign == before:
            options.append(("", REPEATED))
        before = sign
        further: dict[int, tuple[float, tuple]] = {}
        for history, (chance, text) in paths.items():
            for letter, channel in options or [(" ", DISGUISED)]:
                if not letter:
                    steps = [(history, chance + channel, text)]
                elif letter == " ":
                    steps = [(0, chance + channel + float(letters[history, 0]), (text, " "))]
                else:
                    symbol = ord(letter) - 96 if "a" <= letter <= "z" else 27
                    steps = [((history * SYMBOLS + symbol) % SYMBOLS**3, chance + channel + float(letters[history, symbol]), (text, letter))]
                    if history:
                        steps.append((symbol, chance + channel + RUN_TOGETHER + float(letters[history, 0] + letters[0, symbol]), (text, " " + letter)))
                for to, value, reading in steps:
                    if to not in further or value > further[to][0]:
                        further[to] = (value, reading)
        paths = further
    _, text = max(((chance + float(letters[history, 0]), text) for history, (chance, text) in paths.items()), key=lambda path: path[0])
    reading = []
    while text:
        text, last = text
        reading.append(last)
    return "".join(reversed(reading))


def cores(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where each word's letters begin and end, without the signs around them."""
    letters = np.flatnonzero(_LETTER[found.data])
    first, last = np.searchsorted(letters, found.start), np.searchsorted(letters, found.end)
    has = last > first
    low, high = found.start.copy(), found.start.copy()
    low[has], high[has] = letters[first[has]], letters[last[has] - 1] + 1
    return low, high


def disguised(found: Words, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Text index and number of the spelling of every token with more than one reading, and the
    spellings.

    These are words with a look-alike anywhere, a sign or digit among their letters or a letter
    twice in a row, and words of look-alike signs only; digits without any letter are a number.
    Three or more single letters or look-alikes in a row count as one token.
    """
    data, owner = found.data, np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    letter = _LETTER[data]
    twice = np.concatenate([[False], letter[1:] & (data[1:] == data[:-1]) & (data[1:] < 128)])
    letters, alike, digits, doubled = (np.concatenate([[0], np.cumsum(x)]) for x in (letter, _ALIKE[data], _DIGIT[data], twice))
    noisy = alike[found.end] > alike[found.start]
    noisy &= (high > low) | (digits[found.end] == digits[found.start])
    noisy |= (high > low) & ((letters[high] - letters[low] < high - low) | (doubled[high] > doubled[np.minimum(low + 1, high)]))
    _, one, which = np.unique(found.hash[noisy], return_index=True, return_inverse=True)
    spellings = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(found.start[noisy][one], found.end[noisy][one])]
    rows, more = [], len(spellings)
    single = np.concatenate([[False], (found.end - found.start == 1) & (letter | _ALIKE[data])[found.start], [False]])
    steps = np.diff(single.astype(np.int8))
    for a, b in zip(np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)):
        if b - a >= 3:
            for text in np.unique(owner[a:b]):
                run = found.start[a:b][owner[a:b] == text]
                if len(run) >= 3 and letter[run].any():
                    rows.append(int(text))
                    spellings.append(data[run].tobytes().decode())
    return np.concatenate([owner[noisy], np.array(rows, np.int64)]), np.concatenate([which, np.arange(more, len(spellings))]), spellings


class Reader:
    """Turns texts into hashed features; remembers how it read a disguised word."""

    def __init__(self, letters: np.ndarray):
        self.read = lru_cache(maxsize=100_000)(lambda token: restore(token, letters))

    def features(self, texts: pa.Array, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Text index and hash of each word and word beginning, restored readings included."""
        found = words(pc.utf8_lower(texts))
        if not len(found.start):
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        low, high = cores(found)
        owner = np.repeat(np.arange(len(texts)), np.diff(found.first))
        real = high > low
        parts = [(owner[real], low[real], high[real])]
        for n in BEGINNINGS:
            long = high - low > n
            parts.append((owner[long], low[long], low[long] + n))
        rows, starts, ends = (np.concatenate(column) for column in zip(*parts))
        hashes = range_hashes(found.data, starts, ends)
        hashes[real.sum() :] *= np.uint64(3)  # a beginning is another feature than a word so spelled
        if plain:
            return rows, hashes
        noisy, which, spellings = disguised(found, low, high)
        if not spellings:
            return rows, hashes
        more, read = self.features(pa.array([self.read(spelling) for spelling in spellings]), plain=True)
        order = np.argsort(more, kind="stable")
        first = np.searchsorted(more[order], np.arange(len(spellings) + 1))
        n = np.diff(first)[which]
        at = np.arange(n.sum()) + np.repeat(first[which] - np.cumsum(n) + n, n)
        return np.concatenate([rows, np.repeat(noisy, n)]), np.concatenate([hashes, read[order][at]])


def known(rows: np.ndarray, hashes: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the features of some texts those in the sorted ``features``, once each, by position."""
    seen = np.zeros(1 << 20, bool)
    low = np.uint64(len(seen) - 1)
    seen[(features & low).astype(np.int64)] = True
    maybe = seen[(hashes & low).astype(np.int64)]
    rows, hashes = rows[maybe], hashes[maybe]
    at = np.minimum(np.searchsorted(features, hashes), max(0, len(features) - 1))
    hit = features[at] == hashes if len(features) else np.zeros(len(at), bool)
    cells = distinct(rows[hit] * max(1, len(features)) + at[hit])
    return cells // max(1, len(features)), cells % max(1, len(features))


def _occurrences(letters: np.ndarray, features: np.ndarray | None = None):
    """For batches of labelled texts, how many of each label have a feature, or which text has which."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(letters)
        for batch in batches:
            for part in slices(batch, "text"):
                rows, hashes = reader.features(part.column("text"))
                if features is None:
                    order = np.lexsort((hashes, rows))
                    rows, hashes = rows[order], hashes[order]
                    new = np.concatenate([[True], (np.diff(rows) != 0) | (hashes[1:] != hashes[:-1])])[: len(rows)]
                    values, n = np.unique(hashes[new], return_counts=True)
                    yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(n.astype(np.int64))], ["feature", "n"])
                else:
                    rows, at = known(rows, hashes, features)
                    edges = pa.array(np.searchsorted(rows, np.arange(part.num_rows + 1)), pa.int32())
                    yield pa.record_batch([part.column("label"), pa.ListArray.from_arrays(edges, pa.array(at, pa.int32()))], ["label", "present"])

    return run


def train(documents: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, label 0 or 1) of ``documents``; the letters from all texts.

    Features are words and beginnings found in several toxic documents and far oftener there than
    in others. About ``most`` documents of each label, chosen by a hash of the id, are used;
    scores follow the share that each label has among all ``labels``.
    """
    letters = letter_model(documents)
    rated = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", F.col("label").cast("long").alias("label"))
    sizes = {row["label"]: row["count"] for row in rated.groupBy("label").count().collect()}
    limits = {label: int((1 << 20) * min(1.0, most / n)) for label, n in sizes.items()}
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.when(F.col("label") == 1, limits.get(1, 0)).otherwise(limits.get(0, 0))
    sample = documents.select("doc_id", "text").join(F.broadcast(rated.where(chosen)), "doc_id").select("text", "label")

    def counts(label: int) -> DataFrame:
        found = sample.where(F.col("label") == label).mapInArrow(_occurrences(letters), "feature long, n long")
        return found.groupBy("feature").agg(F.sum("n").alias("n"))

    common = counts(1).where(F.col("n") >= LEAST_DOCUMENTS).toPandas()
    features = np.sort(common["feature"].to_numpy(np.int64).view(np.uint64))
    rows = sample.mapInArrow(_occurrences(letters, features), "label long, present array<int>").toPandas()
    if len(sizes) < 2 or not len(features) or rows["label"].nunique() < 2:
        return ToxicityModel(letters, np.empty(0, np.uint64), QualityModel(np.zeros(1, np.float32), np.array([2.0])))
    grades = rows["label"].to_numpy()
    owner = np.repeat(np.arange(len(rows)), rows["present"].map(len))
    present = np.concatenate(rows["present"].tolist()).astype(np.int64)
    toxic, clean = (np.bincount(present[grades[owner] == label], minlength=len(features)) / (grades == label).sum() for label in (1, 0))
    telling = toxic > LEAST_RATIO * (clean + 0.5 / (grades == 0).sum())
    kept = telling[present]
    place = np.cumsum(telling) - 1
    model = fit(owner[kept], place[present[kept]], np.ones(int(kept.sum())), grades)
    # If one label was thinned more than the other, the sample's odds are off by that factor.
    thresholds = model.thresholds + np.log(limits[1] / limits[0])
    return ToxicityModel(letters, features[telling], QualityModel(model.weights[: max(1, telling.sum())], thresholds))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability, from 0 to 1, that a text is toxic. Texts without words, null included, get
    that of a text without any known feature."""

    @F.arrow_udf(T.DoubleType())
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(model.letters)
        for texts in columns:
            scores = [np.empty(0)]
            for part in slices(pa.record_batch([texts], ["text"]), "text"):
                rows, at = known(*reader.features(part.column("text")), model.features)
                scores.append(np.bincount(rows, model.regression.weights[at], part.num_rows))
            yield pa.array(model.regression.reaching(np.concatenate(scores))[:, 0])

    return score(text)


def score_documents(documents: DataFrame, model: ToxicityModel, predicted_from: float = PREDICTED_FROM) -> DataFrame:
    """One row for each document: doc_id, score and predicted (1 from ``predicted_from`` on)."""
    scored = documents.select("doc_id", toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= predicted_from).cast("int"))


def scored_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, scored by a model that never saw the labels of those held out.

    A document is held out when the CRC-32 of its id as text leaves 1 when divided by 3.
    """
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return score_documents(documents, train(documents, labels)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
