"""Dealing documents to shards on a consistent-hash ring with bounded loads.

Every shard owns many points on a ring of hashes.  A document belongs to the
first point clockwise from its own hash.  A shard takes no more than its share;
documents beyond that continue clockwise to the next shard with room.  So the
balance is exact, and a change of the number of shards moves few documents.

How far the documents of a ring point travel depends only on how many documents
each point has.  These counts are as many as the ring has points, whatever the
size of the corpus, so the driver plans with them; the documents themselves find
their place by their rank at their point.
"""

from __future__ import annotations

import hashlib
import json
from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 24
POINTS_PER_SHARD = 64
RING_SIZE = 1 << 14
ROWS_PER_CELL = 4096


def _ring(shards: int, points: int) -> tuple[list[int], list[int]]:
    """The shard of each ring point in clockwise order, and the point that each ring position leads to."""
    placed = sorted((int.from_bytes(hashlib.md5(f"{s}/{p}".encode()).digest()[:8], "big") % RING_SIZE, s, p)
                    for s in range(shards) for p in range(points))
    leads, point = [], 0
    for position in range(RING_SIZE):
        while point < len(placed) and placed[point][0] < position:
            point += 1
        leads.append(point % len(placed))
    return [s for _, s, _ in placed], leads


def plan_loads(counts: list[int], owner: list[int], shards: int) -> list[dict]:
    """Which ranks of each ring point go to which shard, and to which slots there."""
    total = sum(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    out = []

    def serve(point: int, first: int, n: int, shard: int) -> None:
        out.append({"point": point, "first": first, "last": first + n - 1, "shard": shard,
                    "base": filled[shard] - first})
        room[shard] -= n
        filled[shard] += n

    waiting = []
    for point, n in enumerate(counts):
        taken = min(n, room[owner[point]])
        if taken:
            serve(point, 0, taken, owner[point])
        waiting.append((taken, n - taken))
    carried: deque = deque()
    for step in range(2 * len(counts)):
        point = step % len(counts)
        if step < len(counts) and waiting[point][1]:
            carried.append((point, *waiting[point]))
        while carried and room[owner[point]]:
            source, first, n = carried.popleft()
            taken = min(n, room[owner[point]])
            serve(source, first, taken, owner[point])
            if n > taken:
                carried.appendleft((source, first + taken, n - taken))
    return out


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
                  points_per_shard: int = POINTS_PER_SHARD) -> DataFrame:
    """One row per document: id, size, text_crc32, shard, slot.

    ``size`` is the UTF-8 length of the text plus 8 bytes for the id.  Shards
    hold equally many rows, or one more; ``slot`` numbers the rows of a shard from 0.

    A null text counts as empty.  Null ids share one place on the ring, as do
    repeated ids; their rows are told apart by their text, and equal rows get
    places in arbitrary order.  An empty table gives an empty result.  Other columns
    are not read, whatever their names.
    """
    owner, leads = _ring(shards, points_per_shard)
    lead_of = F.from_json(F.lit(json.dumps(leads)), "array<int>")
    body = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), (F.octet_length(body) + F.lit(8).cast("long")).alias("size"),
                       F.crc32(F.encode(body, "UTF-8")).alias("text_crc32")) \
        .withColumn("point", F.element_at(lead_of, (F.pmod(F.xxhash64("id"), F.lit(RING_SIZE)) + 1).cast("int")))

    counts = [0] * len(owner)
    for point, n in docs.groupBy("point").count().collect():
        counts[point] = n
    cells = 1 + sum(counts) // (len(owner) * ROWS_PER_CELL)
    docs = docs.withColumn("cell", F.pmod(F.xxhash64("id", F.lit("cell")), F.lit(cells)))
    before = docs.groupBy("point", "cell").count().select(
        "point", "cell", (F.sum("count").over(Window.partitionBy("point").orderBy("cell")) - F.col("count"))
        .alias("before"))
    place = Window.partitionBy("point", "cell").orderBy(F.xxhash64("id"), "id", "text_crc32", "size")
    ranked = docs.withColumn("row", F.row_number().over(place) - 1).join(before, ["point", "cell"]) \
        .withColumn("rank", F.col("before") + F.col("row"))

    plan = docs.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(plan_loads(counts, owner, shards))),
        "array<struct<point:int,first:long,last:long,shard:int,base:long>>")))
    plan = plan.withColumnRenamed("point", "from_point")
    return ranked.join(F.broadcast(plan), (F.col("point") == F.col("from_point"))
                       & F.col("rank").between(F.col("first"), F.col("last"))) \
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                (F.col("base") + F.col("rank")).alias("slot"))
