"""Groups of linked ids, whatever the length of the chains between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.session import checkpoint_root


def connected_groups(links: DataFrame) -> DataFrame:
    """id and group (the smallest id linked to it, through any others) for each id in ``links`` (a, b).

    In each round an id takes the smallest group among its neighbours, then the
    group which that one has, so a chain needs rounds by the logarithm of its length.
    Rounds are cut off by checkpoints in the shared folder.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    groups = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("group")).withColumn("group", F.least("id", "group")).checkpoint()
    while True:
        near = both.join(groups, F.col("b") == F.col("id")).groupBy("a").agg(F.min("group").alias("near"))
        moved = groups.join(near, F.col("id") == F.col("a")).select("id", F.col("group").alias("was"), F.least("group", "near").alias("to"))
        onward = groups.select(F.col("id").alias("to"), F.col("group").alias("next"))
        moved = moved.join(onward, "to").select("id", "was", F.least("to", "next").alias("group")).checkpoint()
        groups = moved.select("id", "group")
        if moved.where(F.col("was") != F.col("group")).isEmpty():
            return groups
