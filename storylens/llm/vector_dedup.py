"""Near-duplicate vectors by cosine, comparing tiles of vectors in principal-component order.

Vectors are scaled to length one and turned so that their leading coordinates hold most of what sets them
apart.  A tile compares two blocks of vectors: it adds up the products of the leading coordinates, bounds
what the rest can still add by the norms of the remainders, and goes on only with pairs that can reach
the threshold.  Blocks are cut along the first coordinate; two blocks too far apart there are never
compared.  Turning changes no cosine, so the result is exact whatever sample the axes were fitted on.

Equal vectors are merged first.  Tiles return a count per vector and the smallest vector it hangs
together with, never the pairs, so groups of any size stay cheap to report.

Defined results: vectors that are NULL, empty, zero or hold NULL or non-finite numbers link with nothing;
vectors of different lengths do not link; repeated rows count as linked copies; an empty table gives no
rows; columns named like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens.llm.common import checkpointed, packed, with_new
from storylens.llm.components import connected_components

# Rows of a tile whose products are held at a time.
STRIP = 512


def principal_axes(sample: list[list[float]], width: int) -> np.ndarray:
    """Orthonormal axes as columns, those with the largest spread first."""
    x = np.zeros((max(len(sample), 1), width))
    for row, vector in zip(x, sample):
        row[:len(vector)] = vector
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    return np.linalg.eigh(x.T @ x)[1][:, ::-1]


def linked(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``a`` and ``b``, unit vectors in axis order, have a product of ``least`` or more."""
    found = np.zeros((len(a), len(b)), dtype=bool)
    width = a.shape[1]
    rest_a = np.sqrt(np.cumsum((a * a)[:, ::-1], axis=1)[:, ::-1])
    rest_b = np.sqrt(np.cumsum((b * b)[:, ::-1], axis=1)[:, ::-1])
    for at in range(0, len(a), STRIP):
        rows, cols, done = np.arange(at, min(at + STRIP, len(a))), np.arange(len(b)), 0
        sums = np.zeros((len(rows), len(cols)))
        for upto in sorted({min(k, width) for k in (8, 24, width)}):
            sums = sums + a[rows, done:upto] @ b[cols, done:upto].T
            done = upto
            if done == width:
                break
            possible = sums + np.outer(rest_a[rows, done], rest_b[cols, done]) >= least - 1e-9
            keep_r, keep_c = possible.any(axis=1), possible.any(axis=0)
            rows, cols, sums = rows[keep_r], cols[keep_c], sums[keep_r][:, keep_c]
            if not len(rows):
                break
        if len(rows):
            found[np.ix_(rows, cols)] = sums >= least
    return found


def _together(found: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest node that each row and column hangs together with through ``found``."""
    most = np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(a, np.array([b[row].min(initial=most) for row in found]))
        new_b = np.minimum(b, np.array([new_a[col].min(initial=most) for col in found.T]))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def compare_tile(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """``(node, links, root)`` for the linked vectors of one tile, from its rows of both sides."""
    sides, width = [], len(rows["point"].iloc[0]) // 8
    for side in (0, 1):
        part = rows[rows["side"] == side]
        x = np.frombuffer(b"".join(part["point"]), dtype="<f8").reshape(len(part), width)
        sides.append((x, *(part[c].to_numpy() for c in ("node", "copies", "width"))))
    (x, node_a, copies_a, width_a), second = sides
    within = not len(second[1])
    y, node_b, copies_b, width_b = sides[0] if within else second
    found = linked(x, y, least) & (width_a[:, None] == width_b[None, :])
    if within:
        np.fill_diagonal(found, False)
    rows_in, cols_in = found.any(axis=1), found.any(axis=0)
    found = found[rows_in][:, cols_in]
    root_a, root_b = _together(found, node_a[rows_in], node_b[cols_in])
    out = [pd.DataFrame({"node": node_a[rows_in], "links": found @ copies_b[cols_in], "root": root_a})]
    if not within:
        out.append(pd.DataFrame({"node": node_b[cols_in], "links": found.T @ copies_a[rows_in], "root": root_b}))
    return pd.concat(out).astype("int64")


def _placed(known: DataFrame, axes: np.ndarray, block: int) -> DataFrame:
    """Turned unit vectors, in blocks of ``block`` along their first coordinate."""
    @F.pandas_udf("first double, point binary")
    def turned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vectors in batches:
            x = np.zeros((len(vectors), len(axes)))
            for row, vector in zip(x, vectors):
                row[:len(vector)] = vector
            # Scaled twice, so that very large and very small numbers neither overflow nor vanish.
            x /= np.abs(x).max(axis=1, keepdims=True)
            x = x / np.linalg.norm(x, axis=1, keepdims=True) @ axes
            yield pd.DataFrame({"first": x[:, 0], "point": [row.astype("<f8").tobytes() for row in x]})

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, n = TaskContext.get().partitionId(), 0
        for rows in batches:
            yield rows.assign(part=part, n=np.arange(n, n + len(rows)))
            n += len(rows)

    points = known.select("node", "copies", F.size("vector").alias("width"), turned("vector").alias("p")).select(
        "node", "copies", "width", "p.first", "p.point")
    shape = "node long, copies long, width int, first double, point binary, part int, n long"
    ordered = checkpointed(points.repartitionByRange("first").sortWithinPartitions("first", "node")
                           .mapInPandas(numbered, shape))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    return ordered.join(parts, "part").withColumn("block", F.floor((F.col("n") + F.col("earlier")) / block))


def _tiles(placed: DataFrame, least: float) -> DataFrame:
    """``(block, tile, side)``: which blocks meet in which tile; a block's tile with itself has side 0 only."""
    reach = (2 - 2 * least) ** 0.5
    spans = checkpointed(placed.groupBy("block").agg(F.min("first").alias("low"), F.max("first").alias("high")))
    bins = lambda more: F.explode(F.sequence(F.floor(F.col("low") / reach) - more,
                                             F.floor(F.col("high") / reach) + more)).alias("bin")
    left = spans.select(F.col("block").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"), bins(0))
    right = spans.select(F.col("block").alias("b"), "low", "high", bins(1))
    near = (F.col("low") - F.col("high_a") <= reach + 1e-9) & (F.col("low_a") - F.col("high") <= reach + 1e-9)
    pairs = left.join(right, "bin").where(near & (F.col("a") <= F.col("b"))).select("a", "b").distinct()
    tile = F.concat_ws("-", "a", "b").alias("tile")
    return pairs.select(F.col("a").alias("block"), tile, F.lit(0).alias("side")).union(
        pairs.where("a < b").select("b", tile, F.lit(1)))


def near_duplicates(vectors: DataFrame, least: float = 0.95, block: int = 4096, sample: int = 4096) -> DataFrame:
    """``vectors`` (``vec_id``, ``embedding``) with the vectors they link to.

    Added: ``n_links``, how many other vectors have a cosine of ``least`` or more; ``component_id``, the
    smallest ``vec_id`` reachable through links; ``kept``, whether that is the vector itself.  The axes
    are fitted on up to ``sample`` vectors.
    """
    rows = vectors.select(packed(vectors).alias("doc"), "vec_id", F.col("embedding").cast("array<double>").alias("v"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("v", finite) & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.col("v"))).drop("v")
    known = checkpointed(rows.where("vector IS NOT NULL").groupBy("vector").agg(
        F.min("vec_id").alias("least"), F.count("*").alias("copies")).withColumn(
            "node", F.monotonically_increasing_id()))
    width = known.agg(F.max(F.size("vector"))).first()[0] or 1
    shown = known.orderBy(F.xxhash64("node")).limit(sample).select("vector").collect()
    placed = _placed(known, principal_axes([r[0] for r in shown], width), block)
    met = checkpointed(
        placed.select("block", "node", "copies", "width", "point").join(_tiles(placed, least), "block")
        .groupBy("tile").applyInPandas(lambda tile: compare_tile(tile, least), "node long, links long, root long"))
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(met.select("node", "root"))
    joined = known.join(links, "node", "left").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    groups = joined.groupBy("root").agg(F.min("least").alias("component"))
    lookup = joined.join(groups, "root").select(
        F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "component")
    found = rows.join(lookup, F.col("vector") == F.col("same"), "left").withColumn(
        "component", F.coalesce("component", "vec_id"))
    return with_new(found, "doc", n_links=F.coalesce("links", F.lit(0)).cast("long"), component_id=F.col("component"),
                    kept=F.col("vec_id").eqNullSafe(F.col("component")))
