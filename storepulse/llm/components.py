"""Connected components of a graph whose links are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) for every id in ``links`` (a, b).

    Each round takes the smallest label among neighbours and then follows that
    label to its own label, so long chains shrink by half. Every round is stored;
    only the number of changed labels reaches the driver.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")))
    while True:
        near = edges.join(labels, edges["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        joined = labels.join(near, labels["id"] == near["a"]).select("id", F.col("component").alias("was"), F.least("component", "near").alias("now"))
        onward = labels.select(F.col("id").alias("now"), F.col("component").alias("next"))
        moved = stored(joined.join(onward, "now").select("id", "was", F.least("now", "next").alias("component")))
        labels = moved.select("id", "component")
        if moved.filter("was <> component").isEmpty():
            return labels
