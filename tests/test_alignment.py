"""Read alignment against a comparison with every place; genomes and reads are made up."""

import random

import pytest

from seqlake.operators import alignment
from tests.conftest import lines_frame

COMPLEMENT = str.maketrans("ACGT", "TGCA")


def places_by_force(read, records, most):
    """(mismatches, path, seq_id, position, strand) of the best places on both strands."""
    found = []
    for strand, bases in (("+", read.upper()), ("-", read.upper().translate(COMPLEMENT)[::-1])):
        for (path, seq_id), genome in records.items():
            genome = genome.upper()
            for at in range(len(genome) - len(bases) + 1):
                wrong = sum(a != b or a not in "ACGT" for a, b in zip(bases, genome[at:]))
                if wrong <= most:
                    found.append((wrong, path, seq_id, at, strand))
    return sorted(x for x in found if x[0] == min(found)[0])


@pytest.mark.parametrize("chunk", [64, 10_000])
def test_equal_to_comparing_every_place(spark, chunk):
    rng = random.Random(chunk)
    repeat = "".join(rng.choices("ACGT", k=70))
    records = {("g/a.fa", f"s{i}"): "".join(rng.choices("ACGTacgtN", [9] * 8 + [1], k=350)) + repeat + "A" * rng.randint(0, 90) for i in range(3)}
    records["g/b.fa", "s0"] = repeat + "C" * 40
    other = {("h/c.fa", "s0"): repeat}
    reads = {}
    for i in range(60):
        (path, name), genome = rng.choice([*records.items()])
        at = rng.randrange(len(genome) - 40)
        read = list(genome[at : at + 40])
        for place in rng.sample(range(40), rng.randint(0, 5)):
            read[place] = rng.choice("ACGTN")
        read = "".join(read)
        reads[i] = read.upper().translate(COMPLEMENT)[::-1] if i % 2 else read
    reads |= {60: "A" * 40, 61: repeat[:40], 62: "N" * 40, 63: repeat[10:60]}
    frames = [lines_frame(spark, path, [line for (p, name), genome in (records | other).items() if p == path for line in (f">{name} x", genome[:200], genome[200:])]) for path in ("g/a.fa", "g/b.fa", "h/c.fa")]
    table = spark.createDataFrame([(i, "g", read) for i, read in reads.items()], "read_id int, genome string, bases string")
    found = {i: [] for i in reads}
    for row in alignment.align_reads(table, frames[0].union(frames[1]).union(frames[2]), chunk=chunk).collect():
        found[row.read_id].append((row.mismatches, row.path, row.seq_id, row.position, row.strand))
    nowhere = [(None,) * 5]
    assert {i: sorted(x) if x != nowhere else x for i, x in found.items()} == {i: places_by_force(read, records, 3) or nowhere for i, read in reads.items()}


def test_few_anchors_stand_for_a_genome():
    rng = random.Random(5)
    genome = "".join(rng.choices("ACGT", k=20_000)).encode()
    _, places, values = alignment.anchors_of([genome, b"N" * 30], 25, 18)
    assert len(places) < len(genome) / 4
    known = set(zip(places.tolist(), values.tolist()))
    for at in range(0, len(genome) - 25, 97):
        _, (place,), (value,) = alignment.anchors_of([genome[at : at + 25]], 25, 18)
        assert (at + place, value) in known


def test_without_reads_or_genome(spark):
    reads = spark.createDataFrame([(1, "g", "ACGT" * 5)], "read_id int, genome string, bases string")
    lines = lines_frame(spark, "h/a.fa", [">s", "ACGT" * 5])
    assert [tuple(row) for row in alignment.align_reads(reads, lines).collect()] == [(1, None, None, None, None, None)]
    assert alignment.align_reads(reads.limit(0), lines).count() == 0
    with pytest.raises(ValueError):
        alignment.align_reads(reads.selectExpr("read_id", "genome", "'AC' AS bases"), lines)
