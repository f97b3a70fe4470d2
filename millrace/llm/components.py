"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is linked with, for nodes that have links.

    ``links`` has the columns ``a`` and ``b``. Every round ties each node's neighbours to the
    least of them, first those above the node, then those below, until nothing changes; the
    number of rounds grows with the logarithm of the longest chain. Neighbours are never
    gathered in one place, so a node may have any number of them.
    """

    def tie(links: DataFrame) -> DataFrame:
        """Links from each node's neighbours (``b``) to the least of these and the node."""
        least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return links.join(least, "a")

    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = tie(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        tied = tie(large)
        small = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(tied.select("a", "least"))
        links = stored(small.where("a != b").distinct(), "components")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
