"""Interleaving of sources to target weights by Pfair scheduling.

Each source's documents are cut into blocks.  With weight w, block j of a
source may not come before slot floor(j / w) and must come before slot
ceil((j + 1) / w).  In every slot the released block with the earliest
deadline goes next, so at any point each source is less than one block away
from its share, however long the table is.

The schedule is worked out from the numbers of documents alone, with the
weights as exact fractions, and ends where the first source runs out.  Each
block finds its slot by a join, and documents are never gathered by source.
"""

from __future__ import annotations

from array import array
from fractions import Fraction
from heapq import heappop, heappush
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def whole_weights(weights: list[float]) -> list[int]:
    """Whole numbers in exactly the same proportions."""
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    exact = [Fraction(w) for w in weights]
    unit = lcm(*(w.denominator for w in exact))
    return [int(w * unit) for w in exact]


def schedule(weights: list[int], blocks: list[int]) -> list[array]:
    """The slots of each source's blocks, up to the slot of a source that has no block left."""
    total, slots = sum(weights), [array("q") for _ in weights]
    waiting, due, now = [(0, k) for k in range(len(weights))], [], 0
    while True:
        while waiting and waiting[0][0] <= now:
            k = heappop(waiting)[1]
            heappush(due, (-(-(len(slots[k]) + 1) * total // weights[k]), k))
        k = heappop(due)[1]
        if len(slots[k]) == blocks[k]:
            return slots
        slots[k].append(now)
        heappush(waiting, (len(slots[k]) * total // weights[k], k))
        now += 1


def balanced_weights(documents: DataFrame, source_column: str = "source", power: float = 0.5) -> dict[str, float]:
    """Each source's number of documents to a power: 1 keeps the natural mix, 0 gives all sources the same share."""
    source = F.coalesce(F.col(source_column).cast("string"), F.lit(""))
    counts = documents.groupBy(source.alias("source")).count().collect()
    return {r["source"]: r["count"] ** power for r in counts}


def mix_sources(documents: DataFrame, weights: dict[str, float], block_rows: int = 64,
                id_column: str = "doc_id", source_column: str = "source", bucket_rows: int = 20_000) -> DataFrame:
    """All columns of ``documents`` and ``mix_slot``, ``mix_place`` and ``in_mix``.

    Reading by (``mix_slot``, ``mix_place``) interleaves the sources.  No
    document is dropped or repeated: when a source runs out, the others go on
    in their proportions, and ``in_mix`` is false from there on.  A null source is
    the source ''.  A source that has rows but no weight is an error.
    Repeated ids are separate documents; an empty table stays empty.
    """
    if not weights:
        return documents.select("*", F.lit(0).cast("long").alias("mix_slot"), F.lit(0).alias("mix_place"), F.lit(True).alias("in_mix"))
    names = sorted(weights)
    whole = whole_weights([weights[s] for s in names])

    source = F.coalesce(F.col(source_column).cast("string"), F.lit(""))
    rows = documents.withColumns({"mix_source": source, "mix_hash": F.xxhash64(F.col(id_column), F.lit("mix"))})
    sizes = {r["mix_source"]: r["count"] for r in rows.groupBy("mix_source").count().limit(len(names) + 1).collect()}
    if set(sizes) - set(names):
        raise ValueError(f"sources without a weight: {sorted(set(sizes) - set(names))[:5]}")
    slots = schedule(whole, [-(-sizes.get(name, 0) // block_rows) for name in names])
    end = sum(map(len, slots))
    spark = documents.sparkSession
    sources = spark.createDataFrame(pa.table({
        "mix_source": names, "mix_rank": range(len(names)), "mix_done": [len(s) for s in slots], "mix_stride": [sum(whole) / w for w in whole]}))
    planned = spark.createDataFrame(pa.table({
        "mix_rank": pa.concat_arrays([pa.repeat(pa.scalar(k, pa.int64()), len(s)) for k, s in enumerate(slots)]),
        "mix_block": pa.concat_arrays([pa.array(range(len(s)), pa.int64()) for s in slots]),
        "mix_planned": pa.concat_arrays([pa.array(s, pa.int64()) for s in slots])}))

    # A source's rows are numbered within hashed buckets, and the buckets by a running sum of their sizes.
    buckets = max(1, sum(sizes.values()) // bucket_rows)
    rows = rows.withColumn("mix_bucket", F.pmod("mix_hash", F.lit(buckets)))
    earlier = Window.partitionBy("mix_source").orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("mix_source", "mix_bucket").count().select(
        "mix_source", "mix_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("mix_before"))
    within = Window.partitionBy("mix_source", "mix_bucket").orderBy("mix_hash", id_column)
    number = F.row_number().over(within) - 1 + F.col("mix_before")

    later = end + F.floor((F.col("mix_block") - F.col("mix_done")) * F.col("mix_stride")) * len(names) + F.col("mix_rank")
    return (rows.join(offsets.join(sources, "mix_source"), ["mix_source", "mix_bucket"]).withColumn("mix_number", number)
            .withColumn("mix_block", F.floor(F.col("mix_number") / block_rows)).join(planned, ["mix_rank", "mix_block"], "left")
            .withColumns({"mix_slot": F.coalesce("mix_planned", later).cast("long"), "mix_place": (F.col("mix_number") % block_rows).cast("int"),
                          "in_mix": F.col("mix_planned").isNotNull()})
            .select(*documents.columns, "mix_slot", "mix_place", "in_mix"))
