"""Streams over tables that are folders of files, against the same rows read at once."""

import pytest
from pyspark.sql import functions as F

from seqlake.operators import state
from seqlake.sources import control
from seqlake.streaming import jobs


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def write_table(df, folder, name):
    """Save a table as a folder that holds several files."""
    df.repartition(3).write.parquet(f"{folder}/{name}.parquet")


def rows(df):
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))


def made_up_events(spark, *more):
    """Events whose times are not in the order of their ids."""
    return spark.range(60).select(
        "id", F.lit("ucsc").alias("source"), F.concat(F.lit("p"), F.col("id") % 4).alias("primary_id"),
        F.lit(None).cast("string").alias("secondary_id"), F.lit("genome").alias("type"),
        F.timestamp_seconds(F.col("id") * 7 % 60).alias("timestamp"), *more,
    )


def test_collection_status(spark, folder):
    status = F.when(F.col("id") % 3 == 0, "download_complete").otherwise("downloading")
    write_table(made_up_events(spark, status.alias("status"), F.lit(None).cast("string").alias("addendum")), folder, "collection_events")
    found = rows(jobs.stream_collection_status_from_tables(spark, folder))
    assert len(found) == 4 and found == rows(state.latest_collection_status_from_tables(spark, folder))


def test_file_state(spark, folder):
    status = F.when(F.col("id") % 3 == 0, "download_ended").otherwise("touch")
    events = made_up_events(spark, F.lit("a.fa").alias("filename"), status.alias("status"), F.col("id").cast("string").alias("checksum"))
    write_table(events, folder, "file_events")
    found = {row.primary_id: (row.last_status, row.last_checksum) for row in jobs.stream_file_state_from_tables(spark, folder).collect()}
    expected = {}
    for event in sorted(events.collect(), key=lambda event: (event.timestamp, event.id)):
        checksum = event.checksum if event.status == "download_ended" else expected.get(event.primary_id, (None, None))[1]
        expected[event.primary_id] = event.status, checksum
    assert found == expected


def test_listing_changes(spark, folder):
    listing = spark.range(12).select(
        F.col("id").alias("listing_id"), F.lit("ucsc").alias("source"), F.lit("/pub").alias("parent"), F.concat(F.lit("f"), F.col("id") % 2).alias("name"),
        F.timestamp_seconds("id").alias("listed_at"), F.floor(F.col("id") / 6).cast("string").alias("remote_timestring"),
    )
    write_table(listing.union(listing), folder, "listing")
    found = jobs.stream_listing_changes_from_tables(spark, folder).select("name", F.unix_timestamp("listed_at"), "previous", "kind")
    assert sorted(map(tuple, found.collect())) == [("f0", 0, None, "new"), ("f0", 6, "0", "changed"), ("f1", 1, None, "new"), ("f1", 7, "0", "changed")]


def test_log_alerts(spark, folder):
    lines = spark.range(30).select(
        F.col("id").alias("line_id"), F.lit("/logs/run.log").alias("path"), (F.col("id") + 1).cast("int").alias("line_no"),
        F.when(F.col("id") % 5 == 0, "made-up Error").otherwise("done").alias("line"),
    )
    write_table(lines, folder, "control_lines")
    found = rows(jobs.stream_log_alerts_from_tables(spark, folder))
    assert len(found) == 6 and found == rows(control.log_errors_from_tables(spark, folder))
