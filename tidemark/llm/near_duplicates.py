"""Near-duplicate documents by MinHash, confirmed on their full sets of shingles.

One hash per shingle fills all positions of a signature: its high bits choose
the bin, and the smallest hash in a bin is the bin's value.  Empty bins borrow
from others in a fixed random order (optimal densification).  Documents whose
signatures agree in a whole band share a bucket, and a bucket of n documents
gives n - 1 candidate pairs, a star around one of them.  Pairs are confirmed by
comparing the shingle sets of the whole texts.

A star can miss a link between two of its outer documents.  The documents of
buckets that still hold several groups are therefore described by how they
deviate from a template, the shingles that most of their neighbours have.  Two
documents that share no deviation are alike enough only if both are also alike
enough to the document closest to the template, so one more star finds them all.
Any other link needs a number of common deviations, and an exact join on these
finds it: with deviations in one order, rare ones first, the first common one
leaves enough others after it.  Documents with equal sets are one class from the
start, so thousands of copies cost no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import run_dir
from tidemark.llm.words import NOT_SPACE, chunks, mix, runs_of, split_words
from tidemark.operators.graph import components

BINS_BITS, BAND_ROWS, BANDS = 7, 5, 25
BINS = 1 << BINS_BITS
ROW_BITS = 17                 # a chunk's row and a shingle's hash share 64 bits
HASH_BITS = 64 - ROW_BITS
VOTERS = 32                   # about so many documents of a cluster choose its template; any template gives the same links

#: For each bin, all bins in the order in which it borrows from them; it comes first itself.
_LENDERS = np.argsort(np.where(np.eye(BINS, dtype=bool), np.uint64(0), mix(np.arange(BINS * BINS, dtype=np.uint64) + np.uint64(1)).reshape(BINS, BINS)), axis=1)


def shingle_sets(column: pa.Array, size: int) -> np.ndarray:
    """The distinct shingles of a chunk's rows as sorted numbers: row in the high bits, hash below.

    A row with fewer words than a shingle has its whole word sequence as one.
    """
    words = split_words(column, NOT_SPACE, lower=True)
    rows, counts = words.rows.astype(np.uint64), np.diff(words.bounds)
    found, owner = [], []
    for n in range(1, size + 1):
        h = runs_of(words.hashes, n)
        if n == size:
            at = np.flatnonzero(rows[:len(h)] == rows[n - 1:]) if len(h) else np.empty(0, np.int64)
        else:
            at = words.bounds[:-1][counts == n]
        found.append(h[at] + np.uint64(n))
        owner.append(rows[at])
    hashes, owner = np.concatenate(found), np.concatenate(owner)
    keys = np.sort((owner << np.uint64(HASH_BITS)) | (hashes >> np.uint64(ROW_BITS)))
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def _signatures(keys: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Signature of each row, and which rows have any shingle."""
    bins = keys >> np.uint64(HASH_BITS - BINS_BITS)   # row and bin: the first key of each is the bin's minimum
    first = np.flatnonzero(np.append(True, bins[1:] != bins[:-1])) if len(keys) else np.empty(0, np.int64)
    values, filled = np.zeros(rows * BINS, np.uint64), np.zeros(rows * BINS, bool)
    at = bins[first].astype(np.int64)
    values[at], filled[at] = keys[first] & np.uint64((1 << HASH_BITS) - 1), True
    values, filled = values.reshape(rows, BINS), filled.reshape(rows, BINS)
    for start in range(0, rows, 256):
        part = slice(start, start + 256)
        lender = np.take_along_axis(np.broadcast_to(_LENDERS, (len(filled[part]), BINS, BINS)), filled[part][:, _LENDERS].argmax(axis=2)[:, :, None], axis=2)[:, :, 0]
        values[part] = np.take_along_axis(values[part], lender, axis=1)
    return values, filled.any(axis=1)


def _describe(batches: Iterator[pa.RecordBatch], size: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, part in chunks(batch.column(1)):
            for start in range(0, len(part), 1 << 16):
                text = part.slice(start, 1 << 16)
                keys = shingle_sets(text, size)
                counts = np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(text))
                values, filled = _signatures(keys, len(text))
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys & np.uint64((1 << HASH_BITS) - 1), 3), dtype=np.uint64)])
                ends = np.cumsum(counts)
                band = np.zeros((len(text), BANDS), np.uint64)
                for i in range(BAND_ROWS):
                    band = mix(band + values[:, i:BAND_ROWS * BANDS:BAND_ROWS], i + 1)
                offsets = np.concatenate([[0], np.cumsum(np.where(filled, BANDS, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row + start, len(text)), pa.array(counts),
                    pa.array((total[ends] - total[ends - counts]).view(np.int64), mask=~filled),
                    pa.ListArray.from_arrays(offsets, band[filled].reshape(-1).view(np.int64))], names=names)


def _set_of_each(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted shingle hashes of each text."""
    low = np.uint64((1 << HASH_BITS) - 1)
    return [k & low for _, part in chunks(texts) for keys in [shingle_sets(part, size)]
            for k in np.split(keys, np.searchsorted(keys >> np.uint64(HASH_BITS), np.arange(1, len(part)).astype(np.uint64)))]


def _confirm(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs (a, b, text of a, text of b) whose shared shingles make up the given part of all."""
    for batch in batches:
        keep = np.zeros(batch.num_rows, bool)
        for start in range(0, batch.num_rows, 256):
            sides = [_set_of_each(batch.column(side).slice(start, 256), size) for side in (2, 3)]
            for i, (a, b) in enumerate(zip(*sides, strict=True)):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep[start + i] = shared > 0 and 100 * shared >= percent * (len(a) + len(b) - shared)
        yield batch.select([0, 1]).filter(pa.array(keep))


def _votes(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """(cluster, shingle) for each shingle of each (cluster, text)."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            sets = _set_of_each(batch.column(1).slice(start, 256), size)
            at = pa.array(start + np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), pa.array(np.concatenate(sets).view(np.int64))], names=["cluster", "shingle"])


def _deviations(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """One row for each shingle that an (id, root, cluster, text, template) has beyond its template or lacks, and one with -1.

    With t shingles in the template, m missing and e extra ones, two documents
    that share s deviations are alike enough if and only if the sum of their
    weights, 100 m + percent e, is at most (100 - percent) t + (100 + percent) s.
    """
    for batch in batches:
        for row, part in chunks(batch.column(3)):
            found, weights, rooms = [], [], []
            for own, template in zip(_set_of_each(part, size), batch.column(4).slice(row, len(part)), strict=True):
                common = template.values.to_numpy().view(np.uint64) if template.is_valid else np.empty(0, np.uint64)
                extra, missing = (np.setdiff1d(x, y, assume_unique=True).view(np.int64) for x, y in ((own, common), (common, own)))
                found.append(np.concatenate([[-1], 2 * missing, 2 * extra + 1]))
                weights.append(100 * len(missing) + percent * len(extra))
                rooms.append((100 - percent) * len(common))
            counts = [len(f) for f in found]
            at = pa.array(row + np.repeat(np.arange(len(part)), counts))
            yield pa.RecordBatch.from_arrays([
                *(batch.column(i).take(at) for i in range(3)), pa.array(np.concatenate(found)),
                pa.array(np.repeat(weights, counts)), pa.array(np.repeat(rooms, counts))], names=["id", "root", "cluster", "deviation", "weight", "room"])


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, percent: int = 85,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row.

    Words are what white space separates, A-Z in lower case.  Two documents
    are linked if their sets of ``shingle_words``-word shingles share at least
    ``percent`` of all; groups are connected by links, and ``component_id`` is
    a group's smallest id.  A null text and one without words have an empty
    set and stand alone.  Rows with equal texts are always in one group; a
    null id joins the group of its text but never names it unless it is alone.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind, folder = texts.schema["id"].dataType.simpleString(), run_dir(documents.sparkSession, "near-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """Written and read again: the plan starts anew, and Spark knows the table's size when it joins it."""
        rows.write.parquet(f"{folder}/{name}")
        return documents.sparkSession.read.parquet(f"{folder}/{name}")

    names = ["id", "n_shingles", "class", "bands"]
    rows = stored(texts.mapInArrow(lambda b: _describe(b, shingle_words, names), f"id {kind}, n_shingles long, class long, bands array<long>"), "sets")
    filled = rows.where(F.col("class").isNotNull())
    classes = filled.groupBy("class", "n_shingles").agg(F.min("id").alias("first"))
    firsts = filled.join(classes, ["class", "n_shingles"]).where(F.col("id") == F.col("first")).dropDuplicates(["id", "class"])
    places = firsts.select("id", F.posexplode("bands").alias("band", "bucket"))
    crowded = places.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    places = stored(places.join(crowded, ["band", "bucket"]), "places")

    shared = stored(places.select("id").distinct(), "candidates")   # rounds compare only these, so other texts move once at most
    compared = stored(texts.join(shared, "id", "left_semi"), "texts")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        left, right = (compared.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
        return stored(pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
                      .mapInArrow(lambda b: _confirm(b, shingle_words, percent), f"a {kind}, b {kind}"), name)

    tried = stored(_star_pairs(places), "star-pairs")
    links = confirmed(tried, "star-links")
    mixed = stored(_undecided(places, components(links)), "mixed")
    clusters = components(_star_pairs(mixed)).select(F.col("node").alias("id"), F.col("root").alias("cluster"))
    rest = stored(mixed.select("id", "root").distinct().join(clusters, "id").join(compared, "id").select("id", "root", "cluster", "text"), "rest")
    apart = stored(rest.join(_templates(rest, shingle_words, kind), "cluster", "left").select("id", "root", "cluster", "text", "template")
                   .mapInArrow(lambda b: _deviations(b, shingle_words, percent),
                               f"id {kind}, root {kind}, cluster {kind}, deviation long, weight long, room long"), "deviations")
    pairs = stored(_deviation_pairs(apart, percent).join(tried, ["a", "b"], "left_anti"), "rest-pairs")
    groups = components(links.unionByName(confirmed(pairs, "rest-links")))

    merged = classes.select("class", "n_shingles", F.col("first").alias("node"))
    merged = merged.join(groups, "node", "left").withColumn("node", F.coalesce("root", "node"))
    return rows.join(merged, ["class", "n_shingles"], "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("node", "id").alias("component_id"))


def _star_pairs(places: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of each bucket's smallest id with its other documents."""
    centres = places.groupBy("band", "bucket").agg(F.min("id").alias("a"))
    return places.join(centres, ["band", "bucket"]).where(F.col("id") != F.col("a")).select("a", F.col("id").alias("b")).distinct()


def _undecided(places: DataFrame, groups: DataFrame) -> DataFrame:
    """(band, bucket, id, root) of the buckets that hold several groups; in a bucket of two both were compared."""
    rooted = (places.where("n > 2").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("band", "bucket", "id", F.coalesce("root", "id").alias("root")))
    several = rooted.groupBy("band", "bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return rooted.join(several.select("band", "bucket"), ["band", "bucket"])


def _templates(rest: DataFrame, size: int, kind: str) -> DataFrame:
    """(cluster, template): the shingles that more than half of a cluster's voters have."""
    sizes = rest.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / VOTERS).alias("share"))
    voters = rest.join(sizes, "cluster").where(F.pmod(F.xxhash64("id"), "share") == 0).select("cluster", "text")
    votes = voters.mapInArrow(lambda b: _votes(b, size), f"cluster {kind}, shingle long").groupBy("cluster", "shingle").agg(F.count(F.lit(1)).alias("n"))
    most = votes.join(voters.groupBy("cluster").agg(F.count(F.lit(1)).alias("voters")), "cluster").where("2 * n > voters")
    return most.groupBy("cluster").agg(F.collect_list("shingle").alias("template"))


def _deviation_pairs(apart: DataFrame, percent: int, cell_rows: int = 1000) -> DataFrame:
    """Distinct pairs (a, b) that cover every link between different groups of a cluster.

    The document closest to the template is paired with all that it is alike
    enough to, and these count as its group.  Others meet on common deviations.
    The documents of a common deviation are dealt into cells of about
    ``cell_rows``, and every two cells meet under a key of their own.
    """
    centres = apart.where("deviation = -1").groupBy("cluster").agg(F.min(F.struct("weight", "id", "root")).alias("centre"))
    near = F.col("weight") + F.col("centre.weight") <= F.col("room")
    placed = apart.join(centres, "cluster")
    star = placed.where((F.col("deviation") == -1) & near & (F.col("root") != F.col("centre.root"))).select(
        F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b"))

    rows = placed.where("deviation >= 0").select("cluster", "deviation", "id", "weight", "room", F.when(near, F.col("centre.root")).otherwise(F.col("root")).alias("root"))
    several = (rows.groupBy("cluster", "deviation")
               .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("weight").alias("lightest"), F.count(F.lit(1)).alias("n"))
               .where("low < high").drop("low", "high"))
    rare_last = Window.partitionBy("cluster", "id").orderBy(F.desc("n"), F.desc("deviation"))
    dealt = (rows.join(several, ["cluster", "deviation"]).withColumn("left", F.row_number().over(rare_last))
             .where(F.col("left") * (100 + percent) >= F.col("weight") + F.col("lightest") - F.col("room"))
             .withColumn("cells", F.ceil(F.col("n") / cell_rows).cast("int"))
             .withColumn("cell", F.pmod(F.xxhash64("id"), "cells").cast("int")))
    others = F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
    a, b = (dealt.select("cluster", "deviation", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "root", "weight", "left")), *more) for side, more in (
        ("a", ("room", F.col("cell").alias("cell_a"), others.alias("cell_b"))), ("b", (others.alias("cell_a"), F.col("cell").alias("cell_b")))))
    enough = F.least("left_a", "left_b") * (100 + percent) >= F.col("weight_a") + F.col("weight_b") - F.col("room")
    met = (a.join(b, ["cluster", "deviation", "cell_a", "cell_b"]).where((F.col("id_a") < F.col("id_b")) & (F.col("root_a") != F.col("root_b")) & enough)
           .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
    return star.unionByName(met).distinct()
