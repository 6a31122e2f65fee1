"""Pieces of a made-up genome."""

from seqlake.operators.genome import bases_between
from seqlake.sources.fasta import read_fasta_chunks
from tests.conftest import aggregations, lines_frame


def test_places_leave_their_chunks_before_they_are_grouped(spark):
    chunks = read_fasta_chunks(lines_frame(spark, "g/a.fa", [">s", "acgTTGCAac"]), 4)
    places = spark.createDataFrame([("g/a.fa", 1, 2, 9), ("g/a.fa", 1, 0, 4), ("g/a.fa", 1, 3, 3)], "genome string, record_line long, start long, end long")
    out = bases_between(places, chunks, 4)
    assert sorted((r.start, r.end, r.bases) for r in out.collect()) == [(0, 4, "ACGT"), (2, 9, "GTTGCAA")]
    assert aggregations(out) and not any("substring(bases" in step for step in aggregations(out))
