"""Near-duplicate vectors by cosine, through products of quantised tiles.

Different vectors are dealt to blocks, and every two blocks meet in one task, tile by tile.
Components are rounded to 8-bit integers, whose products are exact in single precision.  What
rounding took from each vector is known, and bounds the error of every product: most pairs
are surely below or above the threshold, and only those in between are computed again in
double precision.  A task returns link counts and, for each linked vector, one vector that it
reaches; it never lists the links of a dense group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaguecast.operators.components import components
from plaguecast.llm.storage import numbered, stored

BLOCK = 8192
_TILE = 512
_EXACT = 1 << 16  # pairs computed again at once
_LEVELS = 127
_LINKS = pa.schema({"node": pa.int64(), "root": pa.int64(), "links": pa.int64()})


def units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def quantised(rows: np.ndarray, step: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows as 8-bit multiples of ``step``, and the length of what rounding left of each."""
    levels = np.rint(rows / step).astype(np.int8)
    return levels, np.linalg.norm(rows - levels * step, axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of all pairs of unit rows whose product is at least ``least``, tile by tile.

    If ``u`` is rounded by ``a`` and ``v`` by ``b``, their product is off by |a| + |b| + |a||b|
    at most.
    """
    step = max(np.abs(left).max(), np.abs(right).max()) / _LEVELS
    (rows, row_errors), (columns, column_errors) = quantised(left, step), quantised(right, step)
    kind = np.float32 if left.shape[1] * _LEVELS ** 2 < 1 << 24 else np.float64
    for start in range(0, len(rows), _TILE):
        tile, errors = rows[start:start + _TILE].astype(kind), row_errors[start:start + _TILE]
        for first in range(0, len(columns), 8 * _TILE):
            others = column_errors[first:first + 8 * _TILE]
            products = tile @ columns[first:first + 8 * _TILE].astype(kind).T
            widest = (1 + errors.max()) * (1 + others.max()) - 1
            i, j = np.nonzero(products >= kind((least - widest) / step ** 2 - 1))
            near = products[i, j] * step ** 2
            bound = (1 + errors[i]) * (1 + others[j]) - 1 + 1e-9
            linked = near - bound >= least
            unsure = np.flatnonzero(~linked & (near + bound >= least))
            for part in np.split(unsure, range(_EXACT, len(unsure), _EXACT)):
                exact = np.einsum("ij,ij->i", left[start + i[part]], right[first + j[part]])
                linked[part] = exact >= least
            yield start + i[linked], first + j[linked]


def joined(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Least reachable index of every index, after ``left`` and ``right`` are linked pairwise."""
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _links_of_blocks(least: float, group: pa.Table) -> pa.Table:
    """Links between two blocks, or within one: counts and one reachable vector for each."""
    sides = np.array(group["block"]) == group["first"][0].as_py()
    vectors = units(np.array(group["embedding"].combine_chunks().flatten(), dtype=np.float64).reshape(len(sides), -1))
    nodes, copies = np.array(group["node"]), np.array(group["copies"])
    alone = bool(sides.all() and group["first"][0] == group["second"][0])
    rows = np.flatnonzero(sides)
    columns = rows if alone else np.flatnonzero(~sides)
    links, roots = np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
    for i, j in close_pairs(vectors[rows], vectors[columns], least) if len(rows) and len(columns) else ():
        once = i < j if alone else slice(None)
        i, j = rows[i[once]], columns[j[once]]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        roots = joined(roots, i, j)
    found = np.flatnonzero(links)
    return pa.Table.from_arrays([pa.array(nodes[found]), pa.array(nodes[roots[found]]), pa.array(links[found])],
                                schema=_LINKS)


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, least: float = 0.9, block: int = BLOCK) -> DataFrame:
    """Link vectors whose cosine is at least ``least``, and group what links connect.

    ``vectors`` has vec_id and the array ``embedding``; other columns are not read.  Returns one
    row per input row: vec_id, n_links (other rows linked directly), component_id (smallest
    vec_id of the group) and kept (whether that is the row's own).  Equal vectors are compared
    once.  Vectors that are null, zero or hold a null or non-finite component link with
    nothing, nor do vectors of different lengths.
    """
    rows = vectors.select("vec_id", F.when(comparable(F.col("embedding")), F.col("embedding")).alias("embedding"))
    classes = numbered(rows.where("embedding IS NOT NULL").groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "node", "different-vectors")
    blocks = max(-(-classes.count() // block), 1)
    dealt = classes.select("node", "copies", "embedding", F.size("embedding").alias("size"),
                           F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int").alias("block"))
    meeting = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "node", "copies", "embedding", "size", "block", F.least("block", "other").alias("first"),
        F.greatest("block", "other").alias("second"))
    found = stored(meeting.groupBy("size", "first", "second").applyInArrow(
        lambda group: _links_of_blocks(least, group), "node long, root long, links long"), "vector-links")
    reached = components(found.where("node != root").select(
        F.least("node", "root").alias("low"), F.greatest("node", "root").alias("high")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    rooted = stored(classes.join(counts, "node", "left").join(reached.withColumnRenamed("root", "top"), "node", "left")
                    .select("embedding", "first_id", F.coalesce("top", "node").alias("top"),
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - F.lit(1)).alias("n_links")), "vector-groups")
    smallest = rooted.groupBy("top").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "top").select("embedding", "n_links", "component_id")
    return rows.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
