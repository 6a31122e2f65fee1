"""Release resolution, file names, paths and checksums on a small made-up catalogue."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from seqlake.operators.catalogue import (
    expand_templates, latest_collection_specs, latest_complete_release, latest_snp_file, latest_version,
    match_checksums, resolve_assembly, resolve_paths, resolve_releases,
)

SPEC = """collection_id long, source string, layout string, name string, secondary_id string, type string, search_dir string,
    version_regex string, pinned_id string, min_version double, min_inclusive boolean, excluded_version double, required_regex string,
    files array<struct<filename: string, ordinal: int, subdir: string, manifest: string, checksum_type: string>>, declared_at timestamp"""
DEFAULTS = {
    "source": "s", "secondary_id": "", "type": "genome", "version_regex": None, "pinned_id": None, "min_version": None, "min_inclusive": None,
    "excluded_version": None, "required_regex": None, "files": [], "declared_at": datetime(2024, 1, 1),
}
FASTA = "Homo.PRIMARYID_PLACEHOLDER.dna_sm.{}.fa.gz"

COLLECTIONS = [
    {"layout": "build", "name": "human", "search_dir": "golden", "version_regex": "hg([0-9]+)", "excluded_version": 40.0,
     "files": [("SNPFILE", 0, "database", None, None), ("UNZIPPEDSNPFILE", 1, "", None, None), ("GENOME_FASTA_GZ", 2, "big", "md5sum.txt", "md5")]},
    {"layout": "build", "name": "pinned", "search_dir": "golden", "version_regex": "hg([0-9]+)", "pinned_id": "hs1", "files": [("SNPFILE", 0, "database", None, None)]},
    {"layout": "build", "name": "absent", "search_dir": "golden", "version_regex": "mm([0-9]+)"},
    {"layout": "release", "name": "ensembl", "secondary_id": "Homo", "search_dir": "pub", "version_regex": "release-([0-9]+)", "min_version": 100.0, "required_regex": "fasta",
     "files": [(FASTA.format("toplevel"), 0, "fasta", None, None), (FASTA.format("primary_assembly"), 1, "fasta", "CHECKSUMS", "sum"),
               ("Homo.PRIMARYID_PLACEHOLDER.RELEASE_PLACEHOLDER.gtf.gz", 2, "gtf", None, None)]},
    {"layout": "versioned", "name": "above", "search_dir": "pub", "version_regex": "release-([0-9]+)", "min_version": 108.0, "required_regex": "fasta"},
    {"layout": "versioned", "name": "from", "search_dir": "pub", "version_regex": "release-([0-9]+)", "min_version": 108.0, "min_inclusive": True, "required_regex": "fasta",
     "files": [("notes.txt", 0, "ignored", None, None)]},
    {"layout": "quarterly", "name": "nr", "type": "database", "search_dir": "blast", "files": [("nr.tar.gz", 0, "blast/db", None, None)]},
    {"layout": "quarterly", "name": "nt", "type": "database", "search_dir": "blast", "files": [("nt.tar.gz", 0, "blast/db", None, None)]},
    {"layout": "current", "name": "pfam", "type": "database", "search_dir": "pfam", "files": [("Pfam.hmm", 0, "now", None, None)]},
]
ENTRIES = [
    ("golden", "hg9", True), ("golden", "hg38", True), ("golden", "hg40", True), ("golden", "hg99", False), ("golden", "xhg50", True),
    ("golden/hg38/database", "snp99.txt.gz", False), ("golden/hg38/database", "snp150.txt.gz", False), ("golden/hg38/database", "snp151.txt.gz", False),
    ("golden/hg38/database", "snp152Common.txt.gz", False),
    ("pub", "release-99", True), ("pub", "release-107", True), ("pub", "release-108", True), ("pub", "release-109", True),
    ("pub/release-107", "fasta", True), ("pub/release-108", "fasta", True), ("pub/release-109", "fasta_old", True),
    ("pub/release-108/fasta", "Homo.GRCh38.dna_sm.primary_assembly.fa.gz", False),
]
CONTROL = [
    ("s/blast/db/nr/nr.pal", 1, 'DBLIST "nr.00" "nr.01"'),
    ("s/golden/hg38/big/md5sum.txt", 1, "0a  old.hg38.fa.gz"), ("s/golden/hg38/big/md5sum.txt", 2, "0b  chromosomes/hg38.fa.gz"), ("s/golden/hg38/big/md5sum.txt", 3, "0c  hg38.fa.gz"),
    ("s/blast/db/nr.00.tar.gz.md5", 1, "0d  nr.00.tar.gz"),
]


@pytest.fixture(scope="module")
def tables(spark):
    """Specs, listing entries and control lines."""
    rows = [DEFAULTS | {"collection_id": i} | spec for i, spec in enumerate(COLLECTIONS)]
    names = [part.split()[0] for part in SPEC.split("files")[0].split(",") if part.strip()] + ["files", "declared_at"]
    specs = latest_collection_specs(spark.createDataFrame([tuple(row[n] for n in names) for row in rows], SPEC))
    entries = spark.createDataFrame([("s", *e) for e in ENTRIES], "source string, parent string, name string, is_dir boolean")
    return specs.checkpoint(), entries.checkpoint(), spark.createDataFrame(CONTROL, "path string, line_no int, line string")


def test_newest_build(tables):
    specs, entries, _ = tables
    found = {r["name"]: r for r in latest_version(specs, entries).collect()}
    assert {n: (r.primary_id, r.version) for n, r in found.items()} == {"human": ("hg38", 38), "pinned": ("hs1", None), "absent": (None, None)}
    assert [n for n, r in found.items() if r.error] == ["absent"]


def test_newest_variant_table(tables):
    specs, entries, _ = tables
    found = {r["name"]: (r.snp_file, r.unzipped, r.version, r.error is None) for r in latest_snp_file(specs, entries, latest_version(specs, entries)).collect()}
    assert found == {"human": ("snp151.txt.gz", "snp151.txt", 151, True), "pinned": (None, None, None, False)}


def test_newest_complete_release_and_its_assembly(tables):
    specs, entries, _ = tables
    releases = latest_complete_release(specs, entries)
    assert {r["name"]: (r.release, r.error is None) for r in releases.collect()} == {"ensembl": ("release-108", True), "above": (None, False), "from": ("release-108", True)}
    (row,) = resolve_assembly(specs, entries, releases).collect()
    assert (row.assembly, row.dna_kind, row.error) == ("GRCh38", "primary_assembly", None)


def test_every_layout_gets_its_id(tables):
    found = {r["name"]: (r.primary_id, r.release, r.error is None) for r in resolve_releases(*tables).collect()}
    assert found == {
        "human": ("hg38", None, True), "pinned": ("hs1", None, True), "absent": (None, None, False), "ensembl": ("GRCh38", "release-108", True),
        "above": (None, None, False), "from": ("release-108", "release-108", True), "nr": ("nr", None, True), "nt": ("nt", None, False), "pfam": ("pfam", None, True),
    }


def test_names_paths_and_published_checksums(tables):
    expanded = expand_templates(*tables).checkpoint()
    failed = {(r["name"], r.template) for r in expanded.where("error IS NOT NULL").collect()}
    assert failed == {("pinned", "SNPFILE")}
    paths = resolve_paths(expanded, F.lit("2024-05-01").cast("date")).checkpoint()
    primary = "Homo.GRCh38.dna_sm.primary_assembly.fa.gz"
    toplevel = "Homo.GRCh38.dna_sm.toplevel.fa.gz"
    assert {(r["name"], r.ordinal): (r.remote_path, r.manifest_path, r.local_path) for r in paths.collect()} == {
        ("human", 0): ("golden/hg38/database/snp151.txt.gz", None, "s/hg38/snp151.txt.gz"),
        ("human", 1): ("golden/hg38/snp151.txt", None, "s/hg38/snp151.txt"),
        ("human", 2): ("golden/hg38/big/hg38.fa.gz", "golden/hg38/big/md5sum.txt", "s/hg38/hg38.fa.gz"),
        ("ensembl", 0): (f"pub/release-108/fasta/{toplevel}", None, f"s/release-108/homo/{toplevel}"),
        ("ensembl", 1): (f"pub/release-108/fasta/{primary}", "pub/release-108/fasta/CHECKSUMS", f"s/release-108/homo/{primary}"),
        ("ensembl", 2): ("pub/release-108/gtf/Homo.GRCh38.108.gtf.gz", None, "s/release-108/homo/Homo.GRCh38.108.gtf.gz"),
        ("from", 0): ("pub/release-108/notes.txt", None, "s/release-108/notes.txt"),
        ("nr", 0): ("blast/db/nr.00.tar.gz", "blast/db/nr.00.tar.gz.md5", "s/nr/2024-2/nr.00.tar.gz"),
        ("nr", 1): ("blast/db/nr.01.tar.gz", "blast/db/nr.01.tar.gz.md5", "s/nr/2024-2/nr.01.tar.gz"),
        ("pfam", 0): ("pfam/now/Pfam.hmm", None, "s/pfam/Pfam.hmm"),
    }
    sums = {(r["name"], r.ordinal): (r.remote_checksum, r.line_no, r.error is None) for r in match_checksums(paths, tables[2]).collect()}
    assert sums == {("human", 2): ("0b", 2, True), ("ensembl", 1): (None, None, False), ("nr", 0): ("0d", 1, True), ("nr", 1): (None, None, False)}
