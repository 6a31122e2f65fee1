from pyspark.sql import functions as F

from seqlake.functions import keep_rows


def test_keep_rows_equals_where_with_nulls_and_repeats(spark):
    rows = [(1, "a", None), (1, "a", None), (2, None, "x"), (3, "c", ""), (None, "d", "y")]
    df = spark.createDataFrame(rows, "k int, `odd name` string, v string")
    for cond in [F.col("k") > 1, F.col("v").isNull(), F.col("`odd name`") == "a", F.lit(None).cast("boolean")]:
        kept = keep_rows(df, cond)
        assert kept.columns == df.columns
        assert kept.schema == df.where(cond).schema
        assert sorted(kept.collect(), key=str) == sorted(df.where(cond).collect(), key=str)


def test_keep_rows_leaves_no_filter_below_the_projection(spark):
    df = spark.createDataFrame([("a\tb",), ("c",)], "line string")
    parsed = df.select(F.split("line", "\t").alias("f")).select(F.size("f").alias("n"), F.col("f")[0].alias("first"))
    plan = keep_rows(parsed, F.col("n") > 1)._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" not in plan
    assert plan.count("split(") == 1
    assert [r.first for r in keep_rows(parsed, F.col("n") > 1).collect()] == ["a"]
