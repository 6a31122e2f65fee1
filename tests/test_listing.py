"""Remote file size quantiles: exact counts and sums, quantile ranks within the promised error."""

import os

import pandas as pd
import pytest

from seqlake.sources.listing import file_size_quantiles, listing_from_tables


def _check(result, entries):
    files = entries[(~entries["is_dir"]) & entries["size"].notna()]
    got = {r.source: r for r in result.collect()}
    assert set(got) == set(files["source"].unique())
    for source, group in files.groupby("source"):
        sizes = sorted(int(s) for s in group["size"])
        n = len(sizes)
        row = got[source]
        assert row.files == n and row.total_bytes == sum(sizes)
        for q, value in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            assert value in sizes
            ranks = [i + 1 for i, s in enumerate(sizes) if s == value]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (source, q, value)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quantiles_against_sorted_sizes(spark, data_root, which):
    folder = os.path.join(data_root, which)
    if not os.path.isdir(folder):
        pytest.skip(f"{which} tables missing")
    entries = listing_from_tables(spark, folder)
    _check(file_size_quantiles(entries), entries.toPandas())


def test_quantiles_small_and_skewed(spark):
    # made-up listing: one source holds most files, another a single file, directories ignored
    rows = [("big", False, i % 97 * 1000) for i in range(3000)] + [("one", False, 7), ("one", True, 99), ("none", False, None)]
    pdf = pd.DataFrame(rows, columns=["source", "is_dir", "size"])
    df = spark.createDataFrame(rows, "source string, is_dir boolean, size bigint")
    _check(file_size_quantiles(df), pdf)
