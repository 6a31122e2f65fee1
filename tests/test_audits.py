"""Volume checks and run times on small logs and trees made up for the tests."""

from datetime import datetime, timedelta
from hashlib import md5

from seqlake.operators.audits import run_times, volume_check

START = datetime(2024, 1, 1)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def test_volumes_missing_damaged_and_from_an_older_quarter(spark):
    good = md5(b"good").hexdigest()
    control = [("s/blast/db/x/nr.pal", 1, 'DBLIST "nr.00" "nr.01" "nr.02" "nr.03"')]
    control += [("s/blast/db/nr.00.tar.gz.md5", 1, f"{good}  old/nr.00.tar.gz"), ("s/blast/db/nr.00.tar.gz.md5", 2, "0  nr.00.tar.gz")]
    control += [("s/blast/db/nr.01.tar.gz.md5", 1, f"{good}  nr.01.tar.gz"), ("s/blast/db/nr.02.tar.gz.md5", 1, f"{good}  xnr.02.tar.gz")]
    lines = spark.createDataFrame(control, "path string, line_no int, line string")
    entries = [(1, "s", "blast/db", "nr.00.tar.gz", False), (2, "s", "blast/db", "nr.01.tar.gz", True), (3, "s", "blast", "nr.02.tar.gz", False)]
    listing = spark.createDataFrame([(*e, 1, "t", START) for e in entries], "listing_id long, source string, parent string, name string, is_dir boolean, size long, remote_timestring string, listed_at timestamp")
    files = [
        (1, "s/nr/2024-1/nr.00.tar.gz", at(0), b"bad"), (2, "s/nr/2024-1/nr.00.tar.gz", at(0), b"good"),
        (3, "s/nr/2024-1/nr.01.tar.gz", at(0), b"bad"), (4, "s/nr/2024-1/nr.02.tar.gz", at(0), b"good"), (5, "s/nr/2023-4/nr.03.tar.gz", at(9), b"good"),
    ]
    local = spark.createDataFrame([(i, "staging", p, False, t, bytearray(c)) for i, p, t, c in files], "file_id long, root string, rel_path string, is_dir boolean, modified_at timestamp, content binary")
    found = {r.volume: (r.collection, r.position, r.listed, r.staged, r.checksum_ok) for r in volume_check(lines, listing, local).collect()}
    assert found == {
        "nr.00": ("nr", 0, True, True, True),
        "nr.01": ("nr", 1, False, True, False),
        "nr.02": ("nr", 2, False, True, None),
        "nr.03": ("nr", 3, False, False, None),
    }


def test_runs_reach_from_one_outcome_to_the_next(spark):
    columns = "source string, primary_id string, secondary_id string, type string, status string, timestamp timestamp"
    files = [("downloading", 0), ("downloading", 5), ("download_ended", 6), ("downloading", 20), ("downloading", 30), ("downloading", 60)]
    outcomes = [
        ("download_complete", 10.5), ("download_complete", 10.5), ("copying_to_final", 10.5), ("copying_complete", 12), ("copying_complete", 13),
        ("download_fail", 20), ("download_complete", 20), ("download_complete", 30), ("download_complete", 40), ("copying_to_final", 41),
    ]
    logs = [spark.createDataFrame([("s", "p", secondary, "genome", status, at(t)) for status, t in rows], columns) for rows, secondary in ((files, None), (outcomes, ""))]
    found = sorted(tuple(r)[4:] for r in run_times(*logs).collect())
    assert found == [
        (at(0), at(10.5), at(10.5), at(12), 10.5, 10.5, 12.0),
        (at(30), at(30), None, None, 0.0, None, None),
    ]
