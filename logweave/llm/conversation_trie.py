"""The prefix trie of all conversations: which beginnings are shared, and by whom.

Each turn gets the hash of everything said up to it, so equal beginnings
have equal keys.  Beginnings that very many conversations share are few; they
are summed up by their keys.  Below them each subtree belongs to one task,
which indexes its conversations by (position, turn) in bitsets and finds the
children of a beginning by intersecting its bitset with those of the next turns.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.words import stored

#: The most conversations that one task indexes together.
SHARED_BY_FEW = 1024

ROOT = bytes(16)
STEPS = "conv_id long, depth long, key binary, parent binary, turn binary, bytes long, last boolean"
NODES = ("conv_id long, depth long, parent_conv_id long, parent binary, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
ROWS = 10_000


def _batches(rows: Iterator[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches with the given columns."""
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    fields = [(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))]
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, (_, kind) in zip(zip(*held), fields)],
                                          names=[name for name, _ in fields])

    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield batch()
            held = []
    if held:
        yield batch()


def _rows(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in names))


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation and depth, from the root on, with the key of the beginning up to there."""
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(True).alias("said"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    if conversations is not None:
        said = said.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(False).alias("said")),
                                allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def steps() -> Iterator[tuple]:
            for conversation, rows in groupby(_rows(batches, ["conv_id", "said", "role", "text"]), lambda row: row[0]):
                depth, key, step = 0, ROOT, (conversation, 0, ROOT, None, None, 0)
                for _, is_turn, role, text in rows:
                    if is_turn:
                        yield *step, False
                        role, text = role.encode(), text.encode()
                        turn = xxhash.xxh3_128_digest(len(role).to_bytes(8) + role + text)
                        depth, parent, key = depth + 1, key, xxhash.xxh3_128_digest(key + turn)
                        step = conversation, depth, key, parent, turn, len(text)
                yield *step, True

        return _batches(steps(), STEPS)

    return said.repartition("conv_id").sortWithinPartitions("conv_id", "said", F.asc_nulls_first("turn"), "role", "text") \
        .mapInArrow(run, STEPS)


def _digest(conversations: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, conversations)).encode()).hexdigest()


def subtree(rows: list[tuple]) -> list[tuple]:
    """The nodes below one beginning, itself first, from its conversations' steps.

    ``rows`` are (conversation, depth, parent, turn, bytes, last), by
    conversation and depth; all conversations share the first of their turns.
    """
    top, above = rows[0][1], rows[0][2]
    members, turns, sizes = [], [], {}
    index: dict[tuple[int, bytes], int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    for conversation, depth, _, turn, size, last in rows:
        if depth == top:
            members.append(conversation)
            turns.append([])
        turns[-1].append(turn)
        index[depth, turn] |= 1 << len(members) - 1
        sizes[depth, turn] = size
        if last:
            ended[depth] |= 1 << len(members) - 1

    def picked(bits: int) -> Iterator[int]:
        while bits:
            low = bits & -bits
            yield members[low.bit_length() - 1]
            bits ^= low

    nodes, stack = [], [((1 << len(members)) - 1, top, turns[0][0], -1)]
    while stack:
        within, depth, turn, parent = stack.pop()
        here, count = len(nodes), within.bit_count()
        going_on = within & ~ended[depth]
        n_children = 0
        while going_on:
            following = turns[(going_on & -going_on).bit_length() - 1][depth + 1 - top]
            child = going_on & index[depth + 1, following]
            stack.append((child, depth + 1, following, here))
            going_on ^= child
            n_children += 1
        nodes.append([members[(within & -within).bit_length() - 1], depth, parent, count, n_children, int(not n_children),
                      (count - 1) * sizes[depth, turn], _digest(list(picked(within & ended[depth])))])
    for node in reversed(nodes[1:]):
        nodes[node[2]][5] += node[5]
        nodes[node[2]][6] += node[6]
    return [(conversation, depth, nodes[parent][0] if parent >= 0 else None, None if parent >= 0 else above, *rest)
            for conversation, depth, parent, *rest in nodes]


def _subtrees(steps: DataFrame) -> DataFrame:
    """All nodes below the beginnings that many share; the top ones have the key of their ``parent``."""
    names = ["conv_id", "depth", "parent", "turn", "bytes", "last", "subtree"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((node for _, rows in groupby(_rows(batches, names), lambda row: row[6])
                         for node in subtree([row[:6] for row in rows])), NODES)

    return steps.select(names).repartition("subtree").sortWithinPartitions("subtree", "conv_id", "depth").mapInArrow(run, NODES)


def _ends(steps: DataFrame) -> DataFrame:
    """The digest of the conversations that end at each ``key``, read in order and never held."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for key, rows in groupby(_rows(batches, ["key", "conv_id"]), lambda row: row[0]):
                digest = hashlib.sha256(str(next(rows)[1]).encode())
                for _, conversation in rows:
                    digest.update(b",%d" % conversation)
                yield key, digest.hexdigest()

        return _batches(digests(), "key binary, ends_sha256 string")

    return steps.where("last").select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id") \
        .mapInArrow(run, "key binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, few: int = SHARED_BY_FEW) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn`` (the order, null first), ``role`` and
    ``text``; a null role or text is empty, turns with the same number follow by
    role and text, and rows without ``conv_id`` are left out.
    ``conversations`` names those that may have no turns; they only share the
    empty beginning.  Without any conversation there are no rows.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so,
    ``depth`` the number of turns, ``parent_conv_id`` the ``conv_id`` of the
    beginning one turn shorter.  ``n_children`` counts those one turn longer,
    ``n_leaves`` the longest ones among all that go on from here.
    ``saved_tokens`` says what sharing saves there and here: the bytes of each
    last text, times the conversations but one.  ``ends_sha256`` digests the
    conversations that have no more turns, as decimals joined by commas.
    """
    steps = stored(_steps(turns, conversations), "conversation-steps")
    popular = steps.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > few) | (F.col("key") == F.lit(ROOT)))
    marked = stored(steps.join(popular, "key", "left"), "conversation-beginnings")
    own = marked.where("n IS NULL")
    tops = own.groupBy("conv_id").agg(F.min_by("key", "depth").alias("subtree"))
    below = stored(_subtrees(own.join(tops, "conv_id")), "conversation-subtrees")

    shared = marked.where("n IS NOT NULL")
    nodes = shared.groupBy("key").agg(F.min("conv_id").alias("conv_id"), *(F.any_value(c).alias(c) for c in ("depth", "parent", "bytes", "n")))
    hanging = below.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"))
    inner = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_inner"))
    children = F.coalesce("n_children", F.lit(0)) + F.coalesce("n_inner", F.lit(0))
    nodes = stored(nodes.join(hanging, "key", "left").join(inner, "key", "left").join(_ends(shared), "key", "left").select(
        "key", "conv_id", "depth", "parent", F.col("n").alias("n_convs"), children.alias("n_children"),
        F.when(children == 0, 1).otherwise(F.coalesce("n_leaves", F.lit(0))).alias("n_leaves"),
        ((F.col("n") - 1) * F.col("bytes") + F.coalesce("saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(_digest([]))).alias("ends_sha256")), "conversation-shared")
    # What a shared beginning has counts for all shorter ones of the same conversation.
    way = shared.select(F.col("key").alias("above"), "conv_id", F.col("depth").alias("above_depth"))
    sums = nodes.join(way, "conv_id").where("above_depth <= depth").groupBy(F.col("above").alias("key")).agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("above_id"))
    top = nodes.drop("n_leaves", "saved_tokens").join(sums, "key").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return top.select(below.columns).unionByName(below).join(parents, "parent", "left") \
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_id")).select(COLUMNS)
