"""Hand-written cases at the edges of what the tables hold."""

import gzip
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from seqlake.functions.text import capitalize_first, is_integer_text, strip_trailing_cr
from seqlake.operators.state import unfinished_downloads
from seqlake.session import materialize
from seqlake.sources.control import read_alias_volumes
from seqlake.sources.fasta import assign_records
from tests.conftest import lines_frame


def test_only_one_carriage_return_goes(spark):
    row = spark.range(1).select(strip_trailing_cr(F.lit("a\r\r")), is_integer_text(F.lit("100\r")), is_integer_text(F.lit("-100"))).first()
    assert tuple(row) == ("a\r", False, True)


def test_long_names_stay_whole(spark):
    assert spark.range(1).select(capitalize_first(F.lit("FRUIT fly"))).first()[0] == "Fruit fly"


def test_a_download_that_ended_as_another_began_is_unfinished(spark):
    at = datetime(2024, 1, 1)
    columns = "id long, filename string, primary_id string, secondary_id string, source string, type string, status string, timestamp timestamp"
    events = spark.createDataFrame([(1, "f", "p", "", "s", "genome", "download_ended", at), (2, "f", "p", "", "s", "genome", "downloading", at)], columns)
    (row,) = unfinished_downloads(events).collect()
    assert (row.filename, row.started, row.last_ended) == ("f", at, None)


def test_every_volume_of_an_alias_is_listed(spark):
    line = "DBLIST " + " ".join(f'"v{i}"' for i in range(3000))
    volumes = read_alias_volumes(lines_frame(spark, "s/nr.pal", [line]))
    assert volumes.count() == 3000
