"""SimHash fingerprints of texts, and the search for fingerprints within a Hamming radius.

Every distinct word of a text (between spaces and line ends) is hashed to 64 bits, and each bit casts a
signed vote with the word's weight; the fingerprint keeps the signs.  Texts
that share most of their words differ in few bits.

The votes of two bits travel in one long (32 bits each), so 32 sums count all
64 of them, and everything stays in built-in functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PAIR = 0x0000000100000001  # bits j and j + 32 of a hash shifted right by j


def _word_weight(word: Column) -> Column:
    """Longer words tell texts apart better than the short ones that all texts share."""
    return F.least(F.length(word), F.lit(12)).cast("long")


def text_fingerprints(rows: DataFrame, keys: list[str], texts: list[str]) -> DataFrame:
    """One row per key: ``keys`` and, for each text column, ``<column>_fingerprint`` (a long).

    Equal texts have equal fingerprints.  A null text and one without words
    have fingerprint 0.  Rows with equal keys are taken as one text that holds
    the words of all, so keys should name rows; a null key is a key.
    """
    sides = F.array(*(F.struct(F.lit(i).alias("side"), F.col(c).alias("text")) for i, c in enumerate(texts)))
    keyed = [F.col(c).alias(f"key{i}") for i, c in enumerate(keys)]
    names = [f"key{i}" for i in range(len(keys))]
    each = rows.select(*keyed, F.explode(sides).alias("one")).select(*names, "one.side", "one.text")
    split = F.split(F.replace(F.lower("text"), F.lit("\n"), F.lit(" ")), " ")
    words = each.select(*names, "side", F.explode(F.array_distinct(F.coalesce(split, F.array(F.lit(""))))).alias("word"))
    votes = words.select(*names, "side", F.xxhash64("word").alias("hash"), _word_weight(F.col("word")).alias("weight"))
    sums = votes.groupBy(*names, "side").agg(
        F.sum("weight").alias("total"),
        *(F.sum(F.shiftrightunsigned("hash", j).bitwiseAND(F.lit(_PAIR)) * F.col("weight")).alias(f"bits{j}") for j in range(32)))
    bits = []
    for j in range(32):
        low, high = F.col(f"bits{j}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"bits{j}", 32)
        bits += [F.when(low * 2 > F.col("total"), F.lit(1 << j)).otherwise(F.lit(0).cast("long")),
                 F.when(high * 2 > F.col("total"), F.lit((1 << (j + 32)) - (1 << 64 if j == 31 else 0))).otherwise(F.lit(0).cast("long"))]
    signed = sums.select(*names, "side", reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint"))
    return signed.groupBy(*names).agg(*(F.max(F.when(F.col("side") == i, F.col("fingerprint"))).alias(f"{c}_fingerprint")
                                        for i, c in enumerate(texts))).select(
        *(F.col(n).alias(c) for n, c in zip(names, keys, strict=True)), *(f"{c}_fingerprint" for c in texts))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64.0


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """(query, fingerprint) for all distinct fingerprints within ``radius`` differing bits of each distinct query.

    Both tables have a column ``fingerprint``; nulls match nothing.  The 64
    bits are cut into ``radius`` + 3 blocks.  At most ``radius`` of them can
    differ, so any match agrees in some three blocks, and each choice of three
    is one table to look up.
    """
    count = radius + 3
    edges = [64 * i // count for i in range(count + 1)]
    masks = [sum(((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in chosen) for chosen in combinations(range(count), 3)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]

    def looked_up(rows: DataFrame, name: str) -> DataFrame:
        keys = F.array(*(F.struct(F.lit(i).alias("table"), F.col(name).bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)))
        distinct = rows.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        return distinct.select(name, F.explode(keys).alias("key")).select(name, "key.table", "key.bits")

    close = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint"))) <= radius
    return (looked_up(queries, "query").join(looked_up(fingerprints, "fingerprint"), ["table", "bits"]).where(close)
            .select("query", "fingerprint").distinct())


def next_ids(rows: DataFrame, id_column: str) -> DataFrame:
    """(id, next_id) in ascending order of the distinct ids; the first follows the last.

    Ids are dealt out by range, and each range only needs to know where the
    next one begins, so no task sees all ids.  Null ids are left out.
    """
    ids = rows.select(F.col(id_column).alias("id")).where(F.col("id").isNotNull()).distinct()
    dealt = ids.repartitionByRange("id").select("id", F.spark_partition_id().alias("part")).checkpoint()
    first = dealt.groupBy("part").agg(F.min("id").alias("first"))
    following = first.select("part", F.coalesce(F.lead("first").over(Window.orderBy("part")), F.min("first").over(Window.partitionBy(F.lit(0)))).alias("after"))
    within = dealt.withColumn("next", F.lead("id").over(Window.partitionBy("part").orderBy("id")))
    return within.join(F.broadcast(following), "part").select("id", F.coalesce("next", "after").alias("next_id"))
