import hashlib

from pyspark.sql import functions as F

from seqlake.sources.control import (
    LOG_ERRORS_SQL,
    MANIFESTS_SQL,
    alias_volumes_from_tables,
    log_errors_from_tables,
    manifests_from_tables,
    read_alias_volumes,
    read_manifests,
)
from seqlake.sources.fasta import read_fasta, read_fasta_chunks, sequence_lengths_from_tables
from seqlake.sources.listing import SCAN_LISTING_SQL, listing_from_tables
from seqlake.sources.local_files import (
    CLASSIFY_FILES_SQL,
    PUBLISH_DIFF_SQL,
    checksum_files,
    classified_from_tables,
    publish_diff_from_tables,
)
from tests.conftest import lines_frame
from tests.oracle import assert_matches_sql


def test_manifests(spark):
    lines = ["  abc  a.gz ", "", "1234 3 x", "1 2", "d/e  f  g"]
    md5 = read_manifests(lines_frame(spark, "src/dir/md5sum.txt", lines)).orderBy("line_no").collect()
    assert [(r.line_no, r.checksum, r.name) for r in md5] == [(1, "abc", "a.gz"), (3, None, None), (4, "1", "2"), (5, None, None)]
    sums = read_manifests(lines_frame(spark, "src/dir/CHECKSUMS", lines)).orderBy("line_no").collect()
    assert [(r.line_no, r.checksum, r.name) for r in sums] == [(1, None, None), (3, "01234_3", "x"), (4, None, None), (5, "00d/e_f", "g")]
    assert read_manifests(lines_frame(spark, "src/dir/notes.txt", lines)).count() == 0


def test_alias_volumes(spark):
    quoted = ["# comment", 'TITLE nr', 'DBLIST "nr.00" "nr.01"', "DBLIST nr.09"]
    bare = ["DBLIST nr.00 nr.01"]
    for lines in (quoted, bare):
        rows = read_alias_volumes(lines_frame(spark, "ncbi/db/nr.pal", lines)).orderBy("position").collect()
        assert [(r.collection, r.position, r.archive, r.digest) for r in rows] == [
            ("nr", 0, "nr.00.tar.gz", "nr.00.tar.gz.md5"),
            ("nr", 1, "nr.01.tar.gz", "nr.01.tar.gz.md5"),
        ]


FASTA = [">s1 first record ", "ACGTacgtNN", "AC", ">s2", ">s3", "GGGG\r", "", "CC"]


def test_fasta_chunks_do_not_depend_on_size(spark):
    lines = lines_frame(spark, "g/x.fa", ["junk before"] + FASTA)
    expected = {"s1": "ACGTacgtNNAC", "s2": "", "s3": "GGGGCC"}
    for chunk in (1, 3, 5, 100):
        rows = read_fasta(lines, chunk).collect()
        got = {}
        for r in sorted(rows, key=lambda r: (r.seq_id, r.offset)):
            assert r.offset % chunk == 0
            got[r.seq_id] = got.get(r.seq_id, "") + r.bases
        assert got == expected
        desc = {r.seq_id: r.description for r in rows}
        assert desc == {"s1": "first record", "s2": None, "s3": None}


def test_fasta_across_blocks(spark):
    from seqlake.sources import fasta

    lines = lines_frame(spark, "g/x.fa", FASTA * 3)
    small = fasta.assign_records(lines, block_lines=2).orderBy("line_no").collect()
    big = fasta.assign_records(lines, block_lines=4096).orderBy("line_no").collect()
    assert [(r.record_line, r.offset) for r in small] == [(r.record_line, r.offset) for r in big]
    chunks = read_fasta_chunks(lines, 4).where("record_line = 21").orderBy("offset").collect()
    assert "".join(r.bases for r in chunks) == "GGGGCC"


def test_sequence_lengths(spark, medium):
    stats = sequence_lengths_from_tables(spark, medium)
    chunks = read_fasta(spark.read.parquet(f"{medium}/fasta_lines.parquet"), 777)
    total = chunks.select(F.sum(F.length("bases"))).first()[0]
    assert stats.select(F.sum("length")).first()[0] == total
    assert stats.where("gc > length or masked > length or n_bases > length").count() == 0


def test_checksums(spark):
    rows = [("staging", "a", False, b""), ("staging", "b", False, b"a"), ("staging", "c", False, b"hello\n"),
            ("staging", "d", False, b"ACGT" * 300), ("staging", "e", True, None)]
    df = spark.createDataFrame(rows, "root string, rel_path string, is_dir boolean, content binary")
    got = {r.rel_path: (r.md5, r.bsd_sum, r.size) for r in checksum_files(df).collect()}
    assert got == {
        "a": ("d41d8cd98f00b204e9800998ecf8427e", "00000_0", 0),
        "b": ("0cc175b9c0f1b6a831c399e269772661", "00097_1", 1),
        "c": ("b1946ac92492d2347c6235b4d2611184", "36979_1", 6),
        "d": ("481e3a4736ecc285589310480090c0b8", "65369_2", 1200),
    }


def _python_bsd_sum(data: bytes) -> str:
    s = 0
    for b in data:
        s = (s >> 1) + ((s & 1) << 15)
        s = (s + b) & 0xFFFF
    return f"{s:05d}_{(len(data) + 1023) // 1024}"


def test_checksums_match_python(spark, medium):
    files = spark.read.parquet(f"{medium}/local_files.parquet")
    got = {(r.root, r.rel_path): (r.md5, r.bsd_sum) for r in checksum_files(files).collect()}
    for r in files.where("not is_dir").collect():
        data = bytes(r.content or b"")
        assert got[(r.root, r.rel_path)] == (hashlib.md5(data).hexdigest(), _python_bsd_sum(data))


def test_reference_sql(spark, medium, odd):
    for folder in (medium, odd):
        assert_matches_sql(manifests_from_tables(spark, folder), folder, MANIFESTS_SQL)
        assert_matches_sql(log_errors_from_tables(spark, folder), folder, LOG_ERRORS_SQL)
        assert_matches_sql(listing_from_tables(spark, folder), folder, SCAN_LISTING_SQL)
        assert_matches_sql(classified_from_tables(spark, folder), folder, CLASSIFY_FILES_SQL)
        assert_matches_sql(publish_diff_from_tables(spark, folder), folder, PUBLISH_DIFF_SQL)
    assert alias_volumes_from_tables(spark, medium).count() > 0
