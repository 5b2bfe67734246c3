"""Assignment of documents to shards by a hierarchical weighted hash tree.

Shards hang under racks and racks under regions.  At each level a document draws a hash for
every child and takes the child with the largest ``ln(u) / weight``, so that each child
receives rows in proportion to its weight.  Draws depend only on the document's key and the
child's name: when weights change, documents move only within the subtrees whose weights
changed.  A shard added in a region of its own takes rows only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STEPS = 1 << 53
_RACKS, _SHARDS = 2, 2


@dataclass(frozen=True)
class Node:
    """A region, rack or shard; a shard has no children and carries its own number."""

    name: str
    weight: float = 1.0
    children: tuple["Node", ...] = ()
    shard: int | None = None

    @property
    def total(self) -> float:
        return sum(c.total for c in self.children) if self.children else self.weight


def tree(shards: int) -> Node:
    """Equal shards 0 to ``shards`` - 1, in full regions of 2 racks of 2 shards each."""
    if shards < 1:
        raise ValueError("a tree needs at least one shard")
    regions = []
    for first in range(0, shards, _RACKS * _SHARDS):
        numbers = range(first, min(first + _RACKS * _SHARDS, shards))
        racks = [Node(f"{first}/{rack}", children=tuple(
            Node(f"shard {n}", shard=n) for n in numbers[rack:rack + _SHARDS]))
            for rack in range(0, len(numbers), _SHARDS)]
        regions.append(Node(f"region {first}", children=tuple(racks)))
    return Node("all", children=tuple(regions))


def with_shard(root: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard in a new region, so that no other shard gains rows."""
    leaf = Node(f"shard {shard}", weight, shard=shard)
    region = Node(f"region of {shard}", children=(Node(f"rack of {shard}", children=(leaf,)),))
    return Node(root.name, children=(*root.children, region))


def shard_of(key: Column, node: Node) -> Column:
    """The shard that a key reaches from ``node``; a null key is a key like any other."""
    if node.shard is not None:
        return F.lit(node.shard)
    if len(node.children) == 1:
        return shard_of(key, node.children[0])

    def draw(child: Node) -> Column:
        steps = F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11)
        return F.ln((steps + F.lit(0.5)) / F.lit(float(_STEPS))) / F.lit(child.total)

    best = F.greatest(*map(draw, node.children))
    reached = F.lit(None).cast("int")
    for child in reversed(node.children):
        reached = F.when(draw(child) == best, shard_of(key, child)).otherwise(reached)
    return reached


def sharded(docs: DataFrame, root: Node, grown: Node, buckets: int = 1024) -> DataFrame:
    """Place every document in a shard, with a gapless slot number inside the shard.

    Returns doc_id, size (bytes of the text plus 1; 1 for null), text_crc32 (0 for null),
    law, shard, slot and grown_shard, the shard under the tree ``grown``.  Rows that share a
    doc_id share a shard and take slots of their own.  Slots are numbered in ``buckets``
    hashed parts of each shard, so that no task numbers a whole shard.
    """
    key = F.col("doc_id")
    text = F.coalesce(F.col("text"), F.lit(""))
    part = F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(buckets)).cast("int")
    placed = docs.select("doc_id", text.alias("text")).withColumns(
        {"shard": shard_of(key, root), "part": part})
    sizes = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part",
                          F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    rows = placed.select(
        "doc_id", (F.octet_length("text") + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "part", shard_of(key, grown).alias("grown_shard"))
    return rows.withColumn("place", F.row_number().over(within)).join(
        starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "law", "shard",
        (F.col("start") + F.col("place") - F.lit(1)).cast("long").alias("slot"), "grown_shard")
