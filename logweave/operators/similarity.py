"""Most similar items by the cosine of their ratings, as a sparse matrix product in blocks.

Comparing all pairs of each user's ratings as rows would let one heavy user
make most of the rows.  Here items are cut into blocks of columns and users into
groups; a task multiplies two blocks for one group of users, so a heavy user's
ratings are spread over all pairs of blocks and a popular item's over all groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.numbering import number_rows
from logweave.operators.rank import top_k_per_group
from logweave.operators.reuse import materialize

#: Items in a block; a task holds the products of two blocks, 8 bytes a pair.
BLOCK = 1024
#: Items of the first block whose products are passed on together.
BAND = 64
#: Users whose ratings one task multiplies.
USERS_PER_GROUP = 100_000

PRODUCTS = "low int, high int, band int, met binary, products binary, low_norms binary, high_norms binary"
PACKED = ("met", "products", "low_norms", "high_norms")
FOUND = "item long, other long, similarity double"


def _groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[tuple[tuple, Iterator[dict]]]:
    rows = (row for batch in batches for i in range(0, batch.num_rows, 64) for row in batch.slice(i, 64).to_pylist())
    return groupby(rows, lambda row: tuple(row[k] for k in keys))


def _multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The products of two blocks, summed over the users of a partition."""
    for (low, high), rows in _groups(batches, ("low", "high")):
        met, products = np.zeros((BLOCK, BLOCK), bool), np.zeros((BLOCK, BLOCK))
        norms = np.zeros((2, BLOCK))
        for row in rows:
            (one, a), (two, b) = ([np.array(row[side][c]) for c in ("place", "rating")] for side in ("ours", "theirs"))
            if row["norms"]:
                norms[0, one], norms[1, two] = a, b
            else:
                products[one[:, None], two] += a[:, None] * b
                met[one[:, None], two] = True
        for band in range(BLOCK // BAND):
            part = slice(band * BAND, (band + 1) * BAND)
            # Users of other groups may have met where these have not, and need the norms.
            if met[part].any() or norms.any():
                packed = [pa.compress(x.tobytes(), "zstd", asbytes=True) for x in (met[part], products[part], norms[0, part], norms[1])]
                yield pa.RecordBatch.from_arrays([*(pa.array([x], pa.int32()) for x in (low, high, band)),
                                                  *(pa.array([x], pa.binary()) for x in packed)],
                                                 names=["low", "high", "band", *PACKED])


def _nearest(k: int, digits: int):
    shapes = {"met": (bool, (BAND, BLOCK)), "products": (float, (BAND, BLOCK)), "low_norms": (float, (BAND,)), "high_norms": (float, (BLOCK,))}

    def opened(row: dict, name: str) -> np.ndarray:
        kind, shape = shapes[name]
        return np.frombuffer(pa.decompress(row[name], int(np.prod(shape)) * np.dtype(kind).itemsize, "zstd"), kind).reshape(shape)

    def best(values: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # A stable order leaves the smaller number first among equals.
        order = np.argsort(-values, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(values, order, axis=1), np.take_along_axis(numbers, order, axis=1)

    def listed(first: int, values: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
        item, at = np.nonzero(values > -np.inf)
        return pa.RecordBatch.from_arrays([pa.array(item + first), pa.array(numbers[item, at]), pa.array(values[item, at])],
                                          names=["item", "other", "similarity"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum the products of all groups of users, and keep the best ones of each item on both sides.

        Those of the second block's items are kept over all bands that follow each other.
        """
        for (low, high), bands in groupby(_groups(batches, ("low", "high", "band")), lambda group: group[0][:2]):
            of_high = np.empty((BLOCK, 0)), np.empty((BLOCK, 0), int)
            for (_, _, band), rows in bands:
                met, products, ours, theirs = (np.zeros(shape, kind) for kind, shape in shapes.values())
                for row in rows:
                    met |= opened(row, "met")
                    products += opened(row, "products")
                    ours, theirs = np.maximum(ours, opened(row, "low_norms")), np.maximum(theirs, opened(row, "high_norms"))
                length = np.sqrt(np.outer(ours, theirs))
                cosine = np.divide(products, length, out=np.zeros_like(products), where=length > 0)
                cosine = np.floor(cosine * 10 ** digits + 0.5) / 10 ** digits
                cosine[~met | (length == 0)] = -np.inf
                first = low * BLOCK + band * BAND
                if low == high:
                    cosine[np.arange(BAND), band * BAND + np.arange(BAND)] = -np.inf
                else:
                    numbers = np.broadcast_to(first + np.arange(BAND), (BLOCK, BAND))
                    of_high = best(np.hstack([of_high[0], cosine.T]), np.hstack([of_high[1], numbers]))
                yield listed(first, *best(cosine, np.broadcast_to(high * BLOCK + np.arange(BLOCK), cosine.shape)))
            yield listed(high * BLOCK, *of_high)

    return run


def similar_items(ratings: DataFrame, user: str, item: str, rating: str, k: int = 10, digits: int = 6,
                  users_per_group: int = USERS_PER_GROUP) -> DataFrame:
    """Each item's ``k`` most similar ones: ``item``, ``rank``, ``other``, ``similarity``.

    Several ratings of an item by a user count as their mean, a missing one as 0.  The
    cosine is rounded half up to ``digits`` places and ties go by ``other``.
    Items without a common user, or rated 0 by all, are no pair.  Rows with a
    null user, item or rating are left out.
    """
    entries = ratings.select(F.col(user).alias("user"), F.col(item).alias("name"), F.col(rating).alias("rating")) \
        .dropna().groupBy("user", "name").agg(F.avg("rating").alias("rating"))
    entries = materialize(entries)
    norms = entries.groupBy("name").agg(F.sum(F.col("rating") * F.col("rating")).alias("norm"))
    items = number_rows(norms, ["name"])
    # The norms go along as the ratings of one more user, the null one, not with every rating.
    every = items.select(F.lit(None).alias("user"), "number", F.col("norm").alias("rating"))
    dealt = entries.join(items.select("name", "number"), "name").select("user", "number", "rating").unionByName(every) \
        .withColumn("user", F.struct("user"))
    row = F.struct((F.col("number") % BLOCK).cast("short").alias("place"), "rating")
    packed = dealt.groupBy("user", F.floor(F.col("number") / BLOCK).cast("int").alias("block")).agg(F.collect_list(row).alias("row"))
    columns = F.struct(*(F.col(f"row.{c}").alias(c) for c in ("place", "rating")))
    packed = materialize(packed.select("user", "block", columns.alias("row")))
    groups = entries.select("user").distinct().count() // users_per_group + 1
    ours = packed.select("user", F.col("block").alias("low"), F.col("row").alias("ours"))
    theirs = packed.select("user", F.col("block").alias("high"), F.col("row").alias("theirs"))
    pairs = ours.join(theirs, "user").where("low <= high").withColumn("users", F.pmod(F.xxhash64("user"), F.lit(groups))) \
        .repartition("low", "high", "users").sortWithinPartitions("low", "high") \
        .select("low", "high", F.col("user.user").isNull().alias("norms"), "ours", "theirs")
    nearest = _nearest(k, digits)
    if groups == 1:
        # The products of two blocks are complete where they are made.  Dealing the best ones out at once
        # keeps their sort out of the tasks that hold the sorted pairs.
        found = pairs.mapInArrow(lambda batches: nearest(_multiply(batches)), FOUND).repartition("item")
    else:
        cells = ["low", "high", "band"]
        found = pairs.mapInArrow(_multiply, PRODUCTS).repartition(*cells).sortWithinPartitions(*cells).mapInArrow(nearest, FOUND)
    best = top_k_per_group(found, ["item"], k, [F.desc("similarity"), F.asc("other")])
    names = items.select("number", "name")
    return best.join(names.toDF("item", "item_name"), "item").join(names.toDF("other", "other_name"), "other") \
        .select(F.col("item_name").alias("item"), F.col("rank").cast("int"), F.col("other_name").alias("other"), "similarity")
