"""Connected components of an undirected graph held as an edge DataFrame.

Alternates the large-star and small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
group-by and a join on node ids, and the number of rounds grows with the
logarithm of the component size, not with its diameter.  Each round's edges
are checkpointed to the shared checkpoint folder to keep the plan short and
to survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _oriented(edges: DataFrame) -> DataFrame:
    return (edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return _oriented(both.where(F.col("v") > F.col("u")).join(mins, "u")
                     .select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    mins = e.groupBy("b").agg(F.min("a").alias("m"))
    linked = e.join(mins, "b")
    return _oriented(linked.select(F.col("a"), F.col("m").alias("b")).unionByName(
        mins.select(F.col("b").alias("a"), F.col("m").alias("b"))))


def _converged(e: DataFrame) -> bool:
    """Every node points to one root and no root points anywhere."""
    multi = e.groupBy("b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).count()
    if multi:
        return False
    chained = e.select(F.col("a").alias("b")).join(e.select("b"), "b", "left_semi").limit(1).count()
    return chained == 0


def components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, root) for every node with an edge; root is the smallest node id."""
    e = _oriented(edges).checkpoint()
    for _ in range(max_rounds):
        if _converged(e):
            break
        e = _small_star(_large_star(e)).checkpoint()
    else:
        raise RuntimeError("connected components did not converge")
    roots = e.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    return e.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(roots)
