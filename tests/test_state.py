"""What to download, what a download proved, and how a collection fared, rule by rule.

All names, times and checksums are made up for the tests.
"""

from datetime import datetime
from hashlib import md5

from pyspark.sql import functions as F

from seqlake.operators.state import (
    FILE_VERSION_HISTORY_SQL,
    append_events,
    collection_outcomes,
    copied_log,
    detect_changes,
    file_version_history,
    touch_events,
    verify_files,
    version_history_from_tables,
)
from tests.oracle import assert_matches_sql

KEY = "source string, name string, secondary_id string"
EVENT = "id long, filename string, primary_id string, secondary_id string, source string, type string, status string, timestamp timestamp, remote_timestring string, checksum string, addendum string"
GOOD = md5(b"good").hexdigest()


def event(i, filename, time, checksum, status="download_ended", day=1):
    return (i, filename, "p", None, "s", "genome", status, datetime(2024, 1, day), time, checksum, None)


# File, time string in the listing, staged?, published checksum, expected action.
FILES = [
    ("new", "t2", False, None, "download"),
    ("same_time", "t1", True, None, "skip"),
    ("same_sum", "t2", True, GOOD, "touch"),
    ("changed", "t2", True, "00", "download"),
    ("emptied", "t1", True, None, "download"),
    ("unlisted", None, True, None, None),
]
EVENTS = [
    event(1, "new", "t2", GOOD), event(2, "same_time", "t1", "00"), event(3, "same_sum", "t1", GOOD), event(4, "changed", "t1", GOOD),
    event(5, "emptied", "t1", GOOD), event(6, "emptied", "", "", day=2), event(7, "same_time", "t9", "00", "downloading", day=3),
]


def changes(spark, force=False):
    paths = [("s", "c", "", i, "p", f, f"d/{f}", f"s/{f}", "build", "genome", "md5") for i, (f, *_) in enumerate(FILES)]
    paths = spark.createDataFrame(paths, f"{KEY}, ordinal int, primary_id string, filename string, remote_path string, local_path string, layout string, type string, checksum_type string")
    sums = spark.createDataFrame([("s", "c", "", i, f[3]) for i, f in enumerate(FILES) if f[3]], f"{KEY}, ordinal int, remote_checksum string")
    entries = spark.createDataFrame([("s", "d", f, t) for f, t, *_ in FILES if t], "source string, parent string, name string, remote_timestring string")
    return detect_changes(paths, sums, entries, staged(spark), spark.createDataFrame(EVENTS, EVENT), force)


def staged(spark, **content):
    rows = [("staging", f"s/{f}", False, bytearray(content.get(f, b"good"))) for f, _, there, *_ in FILES if there]
    return spark.createDataFrame([*rows, ("published", "s/new", False, bytearray(b"x"))], "root string, rel_path string, is_dir boolean, content binary")


def test_each_file_meets_its_rule(spark):
    found = {r.filename: (r.action, r.error is None) for r in changes(spark).collect()}
    assert found == {f: (action, action is not None) for f, _, _, _, action in FILES}
    forced = {r.filename: r.action for r in changes(spark, force=True).collect()}
    assert forced == {f: "download" if time else None for f, time, *_ in FILES}


def test_downloads_are_checked_against_what_is_published_and_known(spark):
    forced = changes(spark, force=True).checkpoint()
    found = {r.filename: (r.status, r.addendum, r.modified) for r in verify_files(forced, staged(spark, same_time=b"other")).collect()}
    assert found == {
        "same_time": ("download_ended", None, True),
        "same_sum": ("download_ended", "remote_checksum_verified", True),
        "changed": ("remote_checksum_fail", f"local:{GOOD}, remote:00", False),
        "emptied": ("download_ended", None, True),
    }


def test_first_failed_file_decides_a_collection(spark):
    decided = changes(spark).checkpoint()
    (row,) = collection_outcomes(decided, verify_files(decided, staged(spark))).collect()
    assert (row.status, row.failed_file, row.files, row.downloads) == ("download_fail", "changed", 6, 3)
    fine = decided.where("filename IN ('new', 'same_time', 'same_sum')")
    (row,) = collection_outcomes(fine, verify_files(fine, staged(spark))).collect()
    assert (row.status, row.failed_file, row.files, row.downloads) == ("download_complete", None, 3, 1)


def test_events_are_logged_once(spark):
    log = copied_log(spark.createDataFrame(EVENTS, EVENT))
    new = touch_events(changes(spark), F.lit(datetime(2024, 2, 1))).checkpoint()
    (row,) = append_events(new, log).collect()
    assert (row.id > 7, row.filename, row.remote_timestring, row.checksum, row.addendum) == (True, "same_sum", "t2", GOOD, "timestring_updated")
    assert append_events(new, log).count() == 0
    assert spark.read.parquet(log).count() == len(EVENTS) + 1


def test_versions_of_a_file(spark, small):
    assert_matches_sql(version_history_from_tables(spark, small), small, FILE_VERSION_HISTORY_SQL)
    events = [(1, 1, "a"), (2, 2, "a"), (3, 3, "b"), (4, 3, "c"), (5, 5, "a"), (6, 4, "c"), (7, 1, "a"), (8, 6, None), (9, 7, "")]
    rows = [("f", "p", None, "s", "t", "download_ended", i, datetime(2024, 1, day), "r", checksum, None) for i, day, checksum in events]
    log = spark.createDataFrame(rows, "filename string, primary_id string, secondary_id string, source string, type string, status string, id long, timestamp timestamp, remote_timestring string, checksum string, addendum string")
    found = sorted((r.version, r.checksum, r.valid_from.day, r.valid_to and r.valid_to.day, r.last_confirmed.day) for r in file_version_history(log).collect())
    assert found == [(1, "a", 1, 3, 2), (2, "c", 3, 5, 4), (3, "a", 5, None, 5)]
