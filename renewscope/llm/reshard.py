"""Moves documents between shards so that all hold nearly equal bytes, moving the fewest.

From the sizes of the old shards and the capacities of the new ones, a minimum-cost
flow says how many bytes go from which shard to which; staying costs nothing.  Each
old shard is laid out in blocks, large documents first, and cut at the flows' bounds.
What stays comes first, so the cuts fall between small documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewscope.session import shared_folder

OVERHEAD = 8  # bytes a document takes besides its text
BLOCKS = 64  # of each size class in an old shard
BLOCK = ["old_shard", "size_class", "part"]


def transfers(old: dict[int, int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes by (old shard, new shard) that move the fewest bytes, by successive shortest paths.

    The capacities must add up to the old sizes at least.
    """
    source, sink = "source", "sink"
    room = {(source, ("old", i)): n for i, n in old.items()} | {(("new", j), sink): n for j, n in enumerate(capacities)}
    cost = dict.fromkeys(room, 0)
    for i, n in old.items():
        for j in range(len(capacities)):
            room[("old", i), ("new", j)], cost[("old", i), ("new", j)] = n, int(i != j)
    for a, b in list(room):
        room[b, a], cost[b, a] = 0, -cost[a, b]
    while True:
        reached, before, changed = {source: 0}, {}, True
        while changed:  # costs back along a flow are negative, so paths are relaxed until none gets shorter
            changed = False
            for (a, b), free in room.items():
                if free and a in reached and reached[a] + cost[a, b] < reached.get(b, float("inf")):
                    reached[b], before[b], changed = reached[a] + cost[a, b], a, True
        if sink not in reached:
            return {(i, j): room[("new", j), ("old", i)] for i in old for j in range(len(capacities)) if room[("new", j), ("old", i)]}
        path, at = [], sink
        while at != source:
            path.append((before[at], at))
            at = before[at]
        pushed = min(room[edge] for edge in path)
        for a, b in path:
            room[a, b] -= pushed
            room[b, a] += pushed


def reshard(docs: DataFrame, old_shard: Column, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Even out the shards and rewrite those that change; returns all documents with size, shard and slot.

    ``old_shard`` gives a document's present shard, an int from 0; null means 0.  Slots
    number a shard's documents from 0 without gaps.  A null text takes OVERHEAD bytes.
    Shards that neither gain nor lose documents aren't written anew.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD
    own = F.struct(*docs.columns).alias("row")
    filed = docs.select(own, F.col(key).alias("key"), F.crc32(F.coalesce(text, F.lit(""))).alias("crc"), size.alias("size"), F.coalesce(old_shard, F.lit(0)).cast("int").alias("old_shard"))
    filed = filed.withColumn("size_class", -F.floor(2 * F.log2("size")).cast("int")).withColumn("part", F.pmod(F.xxhash64("key", "crc"), F.lit(BLOCKS)).cast("int"))
    slim = filed.drop("row")

    # A row for each block: their number depends on the shards, not on the documents.
    blocks = slim.groupBy(*BLOCK).agg(F.sum("size").alias("bytes"))
    old = {r.old_shard: r.bytes for r in blocks.groupBy("old_shard").agg(F.sum("bytes").alias("bytes")).collect()}
    total = sum(old.values())
    flows = transfers(old, [(total + j) // shards for j in range(shards)])
    cuts, at = [], dict.fromkeys(old, 0)
    for (i, j), n in sorted(flows.items(), key=lambda f: (f[0][0] != f[0][1], f[0])):
        cuts.append((i, at[i], at[i] + n, j))
        at[i] += n
    cuts = docs.sparkSession.createDataFrame(cuts, "old_shard int, low long, high long, shard int")
    ahead = Window.partitionBy("old_shard").orderBy("size_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("ahead", F.coalesce(F.sum("bytes").over(ahead), F.lit(0))).drop("bytes")

    def placed(rows: DataFrame) -> DataFrame:
        """The rows with their shard, and their number in their block."""
        order = Window.partitionBy(*BLOCK).orderBy("key", "crc", "size").rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumn("place", F.count("*").over(order)).withColumn("middle", F.sum("size").over(order) - F.expr("size div 2") - 1)
        rows = rows.join(F.broadcast(blocks), BLOCK).withColumn("middle", F.col("middle") + F.col("ahead"))
        return rows.join(F.broadcast(cuts), "old_shard").where("middle >= low AND middle < high").drop("low", "high", "middle", "ahead")

    slots = placed(slim).groupBy("shard", *BLOCK).agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    ahead = Window.partitionBy("shard").orderBy(*BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("shard", *BLOCK, (F.coalesce(F.sum("rows").over(ahead), F.lit(0)) - F.col("first")).alias("shift"))
    # Ranges of blocks: a task writes to few shards.
    result = placed(filed.repartitionByRange(*BLOCK)).join(F.broadcast(slots), ["shard", *BLOCK])
    result = result.select("row", "size", (F.col("place") + F.col("shift")).alias("slot"), "shard")

    changed = {k for flow in flows if flow[0] != flow[1] for k in flow}
    path = f"{shared_folder(docs.sparkSession)}/shards-{uuid.uuid4().hex}"
    result.where(F.col("shard").isin(changed)).write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(result.schema).parquet(path)
    same = [j for j in range(shards) if j not in changed]
    return written.unionByName(result.where(F.col("shard").isin(same))) if same else written
