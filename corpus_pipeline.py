"""Prepares a document table for language-model training, stage by stage.

Every stage works on all documents that the one before it kept.  Stage results
are Parquet tables in the shared folder, so a lost executor costs no more than
the tasks it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import run_dir, ship_package
from tidemark.llm import decontamination, languages, mixing, near_duplicates, secrets


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that no known language fits: null, without a letter, or below the calibrated score."""
    model = languages.fit_languages(docs, F.lit(True))
    return languages.identify_languages(docs, model).where(~F.col("rejected")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose sets of five-word shingles are alike by 0.8 or more.

    Rows are told apart by a key of their own, so equal and null ids do no
    harm.  Of rows without any word, one is kept for each id.
    """
    folder = run_dir(spark, "keyed")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(folder)
    keyed = spark.read.parquet(folder)
    groups = near_duplicates.near_duplicate_groups(keyed, shingle_words=5, percent=80, id_column="row_key")
    blank = groups.where("n_shingles = 0").join(keyed.select("row_key", "doc_id"), "row_key").groupBy("doc_id").agg(F.min("row_key").alias("row_key"))
    kept = groups.where("n_shingles > 0 AND row_key = component_id").select("row_key").unionByName(blank.select("row_key"))
    return keyed.join(kept, "row_key", "left_semi").select(docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that share ten consecutive words with a benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def free_of_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces keys, tokens and passwords in the texts; every document stays."""
    found = secrets.find_secrets(docs, secrets.SecretForest(secrets.seed_findings(spark)))
    text = secrets.redacted(F.col("text"), F.col("secrets"))
    changed = F.size("secrets") > 0
    return found.withColumns({"text": F.when(changed, text).otherwise(F.col("text")),
                              "n_chars": F.when(changed, F.length(text).cast("long")).otherwise(F.col("n_chars"))}).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleaves the sources by the square root of their sizes; rows come in training order."""
    return mixing.mix_sources(docs, mixing.balanced_weights(docs)).orderBy("mix_slot", "mix_place")


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", free_of_benchmarks),
    ("secrets", free_of_secrets),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents in ``sf_dir`` after all stages, with their places in the mix."""
    ship_package(spark)
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
