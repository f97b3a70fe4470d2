"""Shards by a tree of weighted hash draws.

A document descends from the root over region and rack to a shard. At each node every
child draws a number from the hash of (id, child), scaled by the child's weight, and the
highest draw wins, so a child gets rows in proportion to its weight. A changed weight
moves rows only between that child and its siblings: shards added as a region of their
own take rows into themselves alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Region, rack, shard and its weight.
Layout = Sequence[tuple[int, int, int, float]]


def layout(shards: int, per_region: int = 4, per_rack: int = 2) -> Layout:
    """Equal shards; one beyond the last full region opens a new region."""
    return [(s // per_region, s // per_rack, s, 1.0) for s in range(shards)]


def draw_shard(key: Column, places: Layout) -> Column:
    """The shard that ``key`` descends to."""
    children: dict[tuple, dict[tuple, float]] = {}
    for region, rack, shard, weight in places:
        path = (region, rack, shard)
        for level in range(3):
            siblings = children.setdefault(path[:level], {})
            siblings[path[:level + 1]] = siblings.get(path[:level + 1], 0.0) + weight
    inner = {path: n for n, path in enumerate(children)}

    def entry(path: tuple, weight: float) -> Column:
        # The name keeps a child's draws the same whatever else the tree holds.
        return F.struct(F.lit("/".join(map(str, path))).alias("name"), F.lit(weight).alias("weight"),
                        F.lit(inner.get(path, path[-1])).alias("to"))

    tree = F.array(*(F.array(*(entry(p, w) for p, w in kids.items())) for kids in children.values()))

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-child["weight"] / F.log(uniform)).alias("draw"), child["to"].alias("to"))

    node = F.lit(inner[()])
    for _ in range(3):
        node = F.array_max(F.transform(F.get(tree, node), draw))["to"]
    return node


def assign_shards(docs: DataFrame, places: Layout, grown: Layout) -> DataFrame:
    """Every document's shard, its shard in the ``grown`` layout, and its slot in the shard.

    Slots follow the order of the ids' hashes, without gaps. Each shard is numbered in
    many hash ranges at once, whose sizes are counted first, so no task gets a whole shard.
    Rows without an id share one shard; a null text has the size 1.
    """
    bits = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"), draw_shard(F.col("doc_id"), places).alias("shard"),
        draw_shard(F.col("doc_id"), grown).alias("grown_shard"), hashed.alias("hashed"),
        F.shiftright(hashed, 63 - bits).alias("range"))
    # At most shards x ranges rows, whatever the number of documents.
    counts = rows.groupBy("shard", "range").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "range").orderBy("hashed", "doc_id", "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(inside) - 1)
            .join(F.broadcast(offsets), ["shard", "range"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("offset") + F.col("place")).alias("slot"), "grown_shard"))
