"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``root``.

    ``links`` has two columns of the same type. In each round every node hangs its larger
    neighbours, and then its smaller ones, on the smallest neighbour; the number of rounds
    grows with the logarithm of the number of nodes. Sums and joins run by node, so the
    links of one node are never held together. Loops and repeated links are fine; without
    links the result is empty.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = stored(large.join(small, "u").select("v", "m").where("v <> m").union(small).toDF("u", "v").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
