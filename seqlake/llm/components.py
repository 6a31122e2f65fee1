"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlake.session import materialize

#: Links for each task and file of a round; small graphs need few.
PART_LINKS = 500_000


def components(links: DataFrame) -> DataFrame:
    """For every node in ``links`` (a, b) the smallest node that it is connected with.

    Returns node and component. Each round takes the smallest label among a node's neighbours and
    then the label of that label, which shortens chains by half, and saves the labels. It ends
    when nothing changes; links of a node with itself are allowed.
    """
    ends = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    files = ends.count() // PART_LINKS + 1
    labels = materialize(ends.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")).coalesce(files), "labels")
    while True:
        near = ends.join(labels, ends["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.col("component").alias("old"), F.least("component", "near").alias("low"))
        onward = labels.select(F.col("node").alias("via"), F.col("component").alias("onward"))
        jumped = lower.join(onward, lower["low"] == onward["via"]).select("node", "old", F.least("low", "onward").alias("component"))
        saved = materialize(jumped.coalesce(files), "labels")
        labels = saved.select("node", "component")
        if saved.where("component < old").isEmpty():
            return labels
