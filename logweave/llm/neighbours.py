"""Nearest neighbours by random projections, a kd-tree and a chi-square stopping test.

Vectors are projected on a few random directions.  The squared projected
distance of two vectors over their squared distance follows a chi-square
distribution, whatever the data.  A kd-tree divides the projections among
tasks.  Near a query in projection comes near in truth, most likely: candidates
are verified in order of their projected distance until the distribution says
that a nearer vector would hardly be left so far behind.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.words import stored
from logweave.session import table_path

DIRECTIONS = 8
CERTAINTY = 0.99
BLOCK_ROWS = 4_096
MOST_LEAVES = 1_024
SAMPLE_ROWS = 20_000
STEP = 256


def chi_square_limit(chance: float, degrees: int) -> float:
    """The value below which a chi-square variable of even ``degrees`` lies with ``chance``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        half = middle / 2
        below = 1 - math.exp(-half) * sum(half ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (middle, high) if below < chance else (low, middle)
    return high


class Leaves:
    """A kd-tree over projected points, from medians of a sample."""

    def __init__(self, sample: np.ndarray, leaves: int):
        self.cuts: list[tuple[int, float] | None] = [None] * (2 * leaves)
        parts = {1: sample}
        self.depth = max(0, (leaves - 1).bit_length())
        for node in range(1, 1 << self.depth):
            part = parts.pop(node)
            axis = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
            cut = float(np.median(part[:, axis])) if len(part) else 0.0
            self.cuts[node] = axis, cut
            below = part[:, axis] <= cut
            parts[2 * node], parts[2 * node + 1] = part[below], part[~below]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point falls into."""
        node = np.ones(len(points), np.int64)
        axes = np.array([c[0] if c else 0 for c in self.cuts])
        cuts = np.array([c[1] if c else 0.0 for c in self.cuts])
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), axes[node]] > cuts[node])
        return node


def usable(vectors: DataFrame, column: str) -> Column:
    """Whether a vector is not null or zero and all its components are finite."""
    component = F.col(column)
    finite = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return component.isNotNull() & finite & F.exists(component, lambda x: x != 0)


def _search(rows: DataFrame, neighbours: int, limit: float) -> DataFrame:
    """Nearest points of each block for every query that visits it.

    ``rows`` are sorted so that a block's points come before its queries,
    which then stream past them.
    """

    def nearest(ids: np.ndarray, points: np.ndarray, vectors: np.ndarray, query: dict) -> list[tuple]:
        far = ((points - query["point"]) ** 2).sum(axis=1)
        order = np.argsort(far, kind="stable")
        order = order[ids[order] != query["id"]]
        best, best_ids = np.zeros(0), np.zeros(0, np.int64)
        reach = query["reach"]
        for start in range(0, len(order), STEP):
            part = order[start:start + STEP]
            if far[part[0]] > limit * reach * reach:
                break
            distance = np.sqrt(((vectors[part] - query["vector"]) ** 2).sum(axis=1))
            best, best_ids = np.append(best, distance), np.append(best_ids, ids[part])
            keep = np.lexsort((best_ids, best))[:neighbours]
            best, best_ids = best[keep], best_ids[keep]
            if len(best) == neighbours:
                reach = min(reach, best[-1])
        return [(query["id"], int(i), float(d)) for i, d in zip(best_ids, best)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, index = None, [], None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if (row["leaf"], row["part"]) != block:
                    block, held, index = (row["leaf"], row["part"]), [], None
                if row["reach"] is None:
                    held.append(row)
                    continue
                if index is None:
                    index = (np.array([r["id"] for r in held], np.int64), np.array([r["point"] for r in held]),
                             np.array([r["vector"] for r in held]))
                if len(index[0]):
                    out += nearest(*index, row | {"point": np.array(row["point"]), "vector": np.array(row["vector"])})
            columns = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                             names=["query_id", "vec_id", "score"])

    found = rows.repartition("leaf", "part").sortWithinPartitions("leaf", "part", F.col("reach").isNotNull()) \
        .mapInArrow(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)


def nearest_neighbours(vectors: DataFrame, queries: Column, neighbours: int = 10, id_column: str = "vec_id",
                       column: str = "embedding", certainty: float = CERTAINTY, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``neighbours`` nearest vectors found for every row for which ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance in double precision; ties go to the smaller id.  A
    nearer vector is missed with a chance of at most ``1 - certainty`` each.
    Vectors that are null, zero or not finite, or that have another length than
    most, take no part; with fewer vectors all are returned.  Rows that share an id are
    never each other's neighbours.

    The tree is built from a sample of about 20,000 rows, but holds every
    vector.  A leaf with more than ``block_rows`` vectors, such as many equal
    ones, is dealt out to parts.
    """
    valid = vectors.where(usable(vectors, column)).select(F.col(id_column).cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector"),
                                                          F.coalesce(queries, F.lit(False)).alias("asks"))
    sizes = valid.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return valid.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    directions = np.random.default_rng(11).standard_normal((sizes["size"], DIRECTIONS))

    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(column.to_list()) @ directions) if len(column) else [], dtype=object)

    points = stored(valid.where(F.size("vector") == sizes["size"]).withColumn("point", project("vector")), "neighbour-points")
    total = sizes["count"]
    share = int(min(1.0, SAMPLE_ROWS / total) * (1 << 30))
    sample = points.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share).select("point").toArrow().column(0).to_pylist()
    leaves = Leaves(np.array(sample).reshape(-1, DIRECTIONS), min(MOST_LEAVES, max(1, total // block_rows)))

    @F.pandas_udf("long")
    def leaf_of(column: pd.Series) -> pd.Series:
        return pd.Series(leaves.leaf_of(np.stack(column.to_list())) if len(column) else [], dtype="int64")

    placed = points.withColumn("leaf", leaf_of("point"))
    corners = [f(F.get("point", F.lit(i))).alias(f"{name}{i}") for i in range(DIRECTIONS) for name, f in (("low", F.min), ("high", F.max))]
    boxes = placed.groupBy("leaf").agg(F.count("*").alias("rows"), *corners).orderBy("leaf").collect()
    parts = {r["leaf"]: -(-r["rows"] // block_rows) for r in boxes}
    lows, highs = (np.array([[r[f"{n}{i}"] for i in range(DIRECTIONS)] for r in boxes]) for n in ("low", "high"))
    names = np.array([r["leaf"] for r in boxes])
    limit = chi_square_limit(certainty, DIRECTIONS)

    @F.pandas_udf("array<struct<leaf:long,part:long>>")
    def blocks(column: pd.Series, reach: pd.Series, home: pd.Series) -> pd.Series:
        out = []
        for point, far, leaf in zip(column, reach, home):
            if np.isinf(far):
                near = [leaf]
            else:
                gap = np.maximum(np.maximum(lows - point, point - highs), 0)
                near = names[(gap ** 2).sum(axis=1) <= limit * far * far].tolist()
            out.append([{"leaf": int(x), "part": p} for x in near for p in range(parts[x])])
        return pd.Series(out, dtype=object)

    amount = F.create_map(*(F.lit(x) for pair in parts.items() for x in pair))[F.col("leaf")]
    own = placed.select("leaf", F.pmod(F.xxhash64("id"), amount).alias("part"), "id", "point", "vector",
                        F.lit(None).cast("double").alias("reach"))

    def visit(asking: DataFrame) -> DataFrame:
        return own.union(asking.withColumn("block", F.explode(blocks("point", "reach", "leaf")))
                         .select("block.leaf", "block.part", "id", "point", "vector", "reach"))

    asking = placed.where("asks")
    first = _search(visit(asking.withColumn("reach", F.lit(float("inf")))), neighbours, limit)
    reached = first.where(F.col("rank") == neighbours).select(F.col("query_id").alias("id"), F.col("score").alias("reach"))
    widest = float(np.sqrt(((highs.max(axis=0) - lows.min(axis=0)) ** 2).sum())) + 1.0
    again = asking.join(reached, "id", "left").withColumn("reach", F.coalesce("reach", F.lit(widest * 1e6)))
    return _search(visit(again), neighbours, limit).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(spark.read.parquet(table_path(tables_dir, "embeddings")), F.col("vec_id") % 100 == 0)
