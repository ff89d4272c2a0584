"""The trie of conversation prefixes: which openings conversations share, and how much text a shared cache saves.

Equal conversations collapse first.  The distinct ones, each a path of turn
digests, are sorted over the whole cluster and cut into blocks.  In sorted
order, conversations that share a prefix stand together, and two neighbours
agree on as many turns as their longest common prefix (LCP) says.  So every
prefix searches its members by itself: a sparse table gives the smallest LCP of
any range, and two binary searches find how far it stays at the prefix's
depth to the left and to the right.

A prefix may reach over the border of a block.  The LCPs at the borders and
across each block, two numbers a block, tell in which block such a prefix begins, and its parts are
added up under that name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN = 24                     # bytes of a turn in a path: 16 of its digest, 8 of its number of characters
TURNS_PER_BLOCK = 1_000_000
IDS_PER_ROW = 50_000


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns by ``turn``, nulls first, then by role and text.

    A turn is a struct whose ``code`` is the hex of its path bytes.  Null roles
    and texts are empty, and equal rows are turns of their own.  Rows without an id are no conversation.  A
    conversation is kept in one row, at about 100 bytes a turn.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    role, said = text("role"), text("text")
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, said))
    turn = F.struct(F.col("turn"), role.alias("role"), F.md5(said).alias("text"),
                    F.concat(digest, F.lpad(F.hex(F.length(said).cast("bigint")), 16, "0")).alias("code"))
    return conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: t["code"]).alias("turns"))


def with_template_openings(own: DataFrame, template: Column, n_turns: Column, most: int = 5) -> DataFrame:
    """Conversations whose first ``n_turns`` turns (up to ``most``) are replaced by those of conversation ``template``.

    A shorter template gives all it has, an absent one nothing.
    """
    heads = own.select(F.col("conv_id").alias("template"), F.slice("turns", 1, most).alias("head"))
    asked = own.select("conv_id", "turns", template.alias("template"), n_turns.alias("n"))
    head = F.coalesce(F.slice("head", F.lit(1), F.col("n")), F.array().cast("array<string>"))
    rest = F.slice("turns", F.col("n") + 1, F.greatest(F.size("turns") - F.col("n"), F.lit(0)))
    return asked.join(heads, "template", "left").select("conv_id", F.concat(head, rest).alias("turns"))


def _id_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the ids of equal paths, sorted and standing together, to long texts."""
    for batch in batches:
        key, ids = np.asarray(batch.column(0).cast(pa.binary()).to_numpy(zero_copy_only=False)), batch.column(1).to_pylist()
        cuts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]])) if len(key) else []
        rows = [(key[a], ids[b], min(end, b + IDS_PER_ROW) - b, ",".join(map(str, ids[b:min(end, b + IDS_PER_ROW)])))
                for a, end in zip(cuts[:-1], cuts[1:]) for b in range(a, end, IDS_PER_ROW)]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else [[]] * 4, (pa.binary(), pa.int64(), pa.int64(), pa.string()))], names=["key", "conv_id", "n", "ids"])


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each path, read from its texts in order, so memory does not grow with the number of copies."""
    key, first, count, digest = None, None, 0, None
    finished = []
    for batch in batches:
        for k, conv_id, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if k != key:
                if key is not None:
                    finished.append((key, first, count, digest.hexdigest()))
                key, first, count, digest = k, conv_id, 0, hashlib.sha256()
            else:
                digest.update(b",")
            count += n
            digest.update(ids.encode())
        yield _digest_rows(finished)
        finished = []
    yield _digest_rows([(key, first, count, digest.hexdigest())] if key is not None else [])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
        zip(*rows) if rows else [[]] * 4, (pa.binary(), pa.int64(), pa.int64(), pa.string()))], names=["key", "conv_id", "n", "ids_sha256"])


def distinct_paths(conversations: DataFrame) -> DataFrame:
    """(path, conv_id, n, ids_sha256): each distinct sequence of turns with its smallest id, its copies and the digest of their ids."""
    paths = conversations.select("conv_id", F.unhex(F.array_join("turns", "")).alias("path")).select(
        "conv_id", "path", F.unhex(F.sha2("path", 256)).alias("key")).checkpoint()
    # Ranges of (path, id) split even a path that a third of all conversations have.
    texts = (paths.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
             .mapInArrow(_id_texts, "key binary, conv_id bigint, n bigint, ids string"))
    copies = texts.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_id_digests, "key binary, conv_id bigint, n bigint, ids_sha256 string")
    return copies.join(paths.select("conv_id", "path"), "conv_id").drop("key")


class RangeMinimum:
    """A sparse table: row k holds the minimum of the 2**k values from each place on."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 << (len(self.rows) - 1) <= len(values):
            half, last = 1 << (len(self.rows) - 1), self.rows[-1]
            self.rows.append(np.minimum(last[:-half], last[half:]))

    def right(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each place, the end of the longest range from it on whose values are all ``least`` or more."""
        at = at.copy()
        for k in range(len(self.rows) - 1, -1, -1):
            row = self.rows[k]
            fits = at < len(row)
            fits[fits] = row[at[fits]] >= least[fits]
            at[fits] += 1 << k
        return at

    def left(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each place, the start of the longest range before it whose values are all ``least`` or more."""
        at = at.copy()
        for k in range(len(self.rows) - 1, -1, -1):
            begin = at - (1 << k)
            fits = begin >= 0
            fits[fits] = self.rows[k][begin[fits]] >= least[fits]
            at[fits] = begin[fits]
        return at

    def minimum(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The smallest value of each range; none may be empty."""
        k = np.frexp(end - start)[1] - 1
        out = np.empty(len(start), self.rows[0].dtype)
        for power in np.unique(k):
            these = k == power
            row = self.rows[power]
            out[these] = np.minimum(row[start[these]], row[end[these] - (1 << power)])
        return out


def _shared_turns(one: bytes, other: bytes) -> int:
    """How many turns two paths have in common at their start."""
    n = min(len(one), len(other)) // TURN
    differ = np.flatnonzero((np.frombuffer(one, np.uint8, n * TURN) != np.frombuffer(other, np.uint8, n * TURN)))
    return int(differ[0]) // TURN if len(differ) else n


_NODE = ("depth int, begins int, parent_begins int, parent_conv_id bigint, conv_id bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, member_chars bigint, node_chars bigint, ends_sha256 string, whole boolean, block int")


def _block_nodes(table: pa.Table, borders: np.ndarray, insides: np.ndarray) -> pa.Table:
    """All prefixes of one block, with what the block adds to their counts.

    ``borders[b]`` is the LCP of the last path before block b and its first one,
    -1 at both ends; ``insides[b]`` is that of block b's first and last path.
    """
    block = table.column("block")[0].as_py()
    table = table.sort_by("path")
    paths = table.column("path").to_pylist()
    m = len(paths)
    lengths = np.array([len(p) // TURN for p in paths])
    lcp = np.array([borders[block], *map(_shared_turns, paths[:-1], paths[1:]), borders[block + 1]])
    turns = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, TURN)
    sizes = np.ascontiguousarray(turns[:, 16:]).view(">i8").reshape(-1).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(sizes)])           # characters before each turn of all paths in a row
    starts = np.concatenate([[0], np.cumsum(lengths)])
    chars = lambda path, depth: before[starts[path] + depth] - before[starts[path]]  # of a path's first turns
    weights = np.asarray(table.column("n").combine_chunks())
    everything = chars(np.arange(m), lengths)

    # Candidates: every depth of every path.  Inside the block, place i of ``inner`` is the border of paths i and i + 1.
    path = np.repeat(np.arange(m), lengths + 1)
    depth = np.arange(len(path)) - np.repeat(starts[:-1] + np.arange(m), lengths + 1)
    inner = RangeMinimum(lcp[1:-1])
    first, last = inner.left(path, depth), inner.right(path, depth)
    new = first == path                                          # a prefix is reported by its first path
    first, last, depth = first[new], last[new], depth[new]
    at_start, at_end = (first == 0) & (lcp[0] >= depth), (last == m - 1) & (lcp[-1] >= depth)

    sums = lambda values: np.concatenate([[0], np.cumsum(values)])
    between = lambda total: total[last + 1] - total[first]
    smallest = RangeMinimum(np.asarray(table.column("conv_id").combine_chunks())).minimum(first, last + 1)
    leaf = lcp[1:] < lengths
    # Borders of exactly the node's depth start further children; they are counted in a list sorted by (LCP, place).
    by_depth = np.sort((lcp[:-1] + 1) * np.int64(m + 1) + np.arange(m))
    key = (depth + 1) * np.int64(m + 1)
    own_start = np.where(at_start, first, first + 1)
    children = np.searchsorted(by_depth, key + last, "right") - np.searchsorted(by_depth, key + own_start) + (~at_start & (lengths[first] > depth))
    upto = np.maximum(depth - 1, 0)
    added = sums(everything - chars(np.arange(m), np.maximum(lcp[:-1], 0)))
    # Each node's last text counts once: all turns of the first path from this depth on, and what later paths add.
    node_chars = np.where(at_start, between(added), everything[first] - chars(first, upto) + added[last + 1] - added[first + 1])
    member_chars = between(sums(weights * everything)) - between(sums(weights)) * chars(first, upto)

    # The block in which a prefix begins that crosses a border; -1 for one that stands in this block alone.
    crossing = RangeMinimum(np.stack([insides, borders[1:]], axis=1).reshape(-1))

    def begins_in(depths: np.ndarray, from_start: np.ndarray, to_end: np.ndarray) -> np.ndarray:
        out = np.where(from_start | to_end, block, -1)
        if from_start.any():
            out[from_start] = crossing.left(np.full(from_start.sum(), 2 * block), depths[from_start]) // 2
        return out

    begins = begins_in(depth, at_start, at_end)
    ends = np.asarray(table.column("ids_sha256").combine_chunks().to_numpy(zero_copy_only=False), object)
    ended = ~at_start & (lengths[first] == depth)
    above = depth - 1
    parent_first, parent_last = inner.left(first, above), inner.right(first, above)
    parent_start, parent_end = (parent_first == 0) & (lcp[0] >= above), (parent_last == m - 1) & (lcp[-1] >= above)
    parent_begins = np.where(depth > 0, begins_in(above, parent_start & (depth > 0), parent_end), -1)
    parent = RangeMinimum(np.asarray(table.column("conv_id").combine_chunks())).minimum(parent_first, parent_last + 1)
    return pa.table({
        "depth": pa.array(depth, pa.int32()), "begins": pa.array(begins, pa.int32()), "parent_begins": pa.array(parent_begins, pa.int32()),
        "parent_conv_id": pa.array(parent, pa.int64(), mask=(depth == 0) | (parent_begins >= 0)), "conv_id": pa.array(smallest, pa.int64()),
        "n_convs": pa.array(between(sums(weights)), pa.int64()), "n_children": pa.array(children, pa.int64()),
        "n_leaves": pa.array(between(sums(leaf)), pa.int64()), "member_chars": pa.array(member_chars, pa.int64()),
        "node_chars": pa.array(node_chars, pa.int64()), "ends_sha256": pa.array(np.where(ended, ends[first], None), pa.string()),
        "whole": pa.array(begins < 0), "block": pa.array(np.full(len(depth), block), pa.int32())})


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations in (conv_id, turns), from the empty one on.

    ``conv_id`` is the smallest id of the conversations that begin so, and names
    the node together with its ``depth`` in turns.  ``parent_conv_id`` is that
    of the node one turn shorter (null for the root), ``n_convs`` counts the
    conversations, ``n_children`` the different next turns and ``n_leaves`` the
    nodes below (itself included) that nothing continues.  ``saved_tokens`` sums, over the
    node and all below it, the characters of the last turn that all
    conversations but one could take from a cache.  ``ends_sha256`` is the
    digest of the ids, in order, of conversations that end here.

    A conversation without turns belongs to the root alone; without any
    conversation there is no root.
    """
    spark = conversations.sparkSession
    paths = distinct_paths(conversations).checkpoint()
    size = paths.agg(F.sum(F.length("path") / TURN + 1)).first()[0]
    if size is None:
        size = 0
    blocks = paths.repartitionByRange(max(1, int(size // TURNS_PER_BLOCK) + 1), "path").withColumn("part", F.spark_partition_id()).checkpoint()
    edges = blocks.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    # One row a block: few enough for one window and for the driver.
    in_order = Window.orderBy("part")
    shared = F.udf(lambda one, other: -1 if one is None else _shared_turns(one, other), "int")
    found = sorted(edges.withColumn("before", F.lag("last").over(in_order))
                   .select("part", shared("before", "first").alias("border"), shared("first", "last").alias("inside")).collect())
    borders, insides = np.array([r.border for r in found] + [-1]), np.array([r.inside for r in found])
    places = spark.createDataFrame([(r.part, i) for i, r in enumerate(found)], "part int, block int")
    nodes = (blocks.join(places, "part").groupBy("block")
             .applyInArrow(lambda table: _block_nodes(table, borders, insides), _NODE).checkpoint())

    # Parts of a prefix that crosses borders are added up, and each of them learns the prefix's smallest id.
    parts = nodes.where("NOT whole")
    crossing = parts.groupBy("begins", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "member_chars", "node_chars")],
        F.max("ends_sha256").alias("ends_sha256"))
    named = (parts.select("begins", "depth", "block").join(crossing.select("begins", "depth", F.col("conv_id").alias("parent")), ["begins", "depth"])
             .select(F.col("begins").alias("parent_begins"), (F.col("depth") + 1).alias("depth"), "block", "parent"))
    top = parts.where("block = begins").select("begins", "depth", "block", "parent_begins", "parent_conv_id")
    columns = ["conv_id", "depth", "block", "parent_begins", "parent_conv_id", "n_convs", "n_children", "n_leaves", "member_chars", "node_chars", "ends_sha256"]
    every = nodes.where("whole").select(*columns).unionByName(crossing.join(top, ["begins", "depth"]).select(*columns))
    # The block is part of the key, so the many children of one node do not meet in one task.
    return every.join(named, ["parent_begins", "depth", "block"], "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), F.coalesce("parent", "parent_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", (F.col("member_chars") - F.col("node_chars")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
