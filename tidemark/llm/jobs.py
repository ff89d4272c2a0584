"""Corpus jobs: each reads the tables in a folder and returns its result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import ship_package
from tidemark.llm import (conversation_trie, decontamination, divergence, fingerprints, languages, mixing, near_duplicates,
                          personal_data, prefix_encoding, repeated_passages, secrets, tokens, urls)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long")


def benchmark_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many of its words stand in a passage of ten words that a test item also has, and which items."""
    found = decontamination.benchmark_matches(
        _table(spark, tables, "documents").select("doc_id", "text"), _table(spark, tables, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id", "n_words", decontamination.hit_words().alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: counts and places of personal data, with what the model adds to the strict patterns."""
    documents = _table(spark, tables, "documents")
    found = personal_data.find_personal_data(documents, personal_data.fit_spans(documents))
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    everything = F.array_sort(F.transform(F.concat("strict", "added"), lambda s: F.struct(
        F.array_position(kinds, s["kind"]).alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    counts = [_count_of(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined_spans(F.col("strict")), 256).alias("base_sha256"),
                        _joined_spans(everything).alias("spans"), F.size("added").cast("long").alias("n_added"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the predicted language; a quarter of the documents, by a hash of the id, is kept out of training."""
    documents = _table(spark, tables, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    model = languages.fit_languages(documents, ~held_out)
    return (languages.identify_languages(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"))


def token_counts(spark: SparkSession, tables: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of ``limit`` tokens.

    ``tokenizer`` is a ``tokenizer.json`` file on the driver, by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        counted = tokens.count_tokens(_table(spark, tables, "documents"), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


#: Sites always taken or left, whatever the model says.
SITE_RULES = [("com/", urls.ALLOW), ("example.com/en/", urls.BLOCK), ("www.example.com/en/", urls.ALLOW),
              ("net/es/", urls.BLOCK), ("net/fr/", urls.BLOCK)]


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Per page: host, path and whether the URL filter allows or blocks it."""
    model = urls.fit_urls(spark.createDataFrame(urls.seed_urls(), "url string, unwanted int"))
    return urls.judge_urls(_table(spark, tables, "pages"), model, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def edit_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its fingerprint, that of a text whose last quarter is replaced by the next document's beginning,
    and how like the two and the next document's are.

    Relies on ``doc_id`` being unique and not null.
    """
    documents = _table(spark, tables, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sizes = documents.select("doc_id", F.length("text").cast("long").alias("n_chars"))
    following = fingerprints.next_ids(sizes, "doc_id").withColumnsRenamed({"id": "doc_id"})
    quarters = (following.join(sizes, "doc_id").select(
        F.col("next_id").alias("doc_id"), F.col("doc_id").alias("owner"), F.floor(F.col("n_chars") / 4).cast("int").alias("quarter")))
    heads = documents.join(quarters, "doc_id").select(F.col("owner").alias("doc_id"), F.col("doc_id").alias("next_id"), "quarter",
                                                      F.substring("text", F.lit(1), F.col("quarter")).alias("head"))
    kept = F.substring("text", F.lit(1), (F.length("text") - F.col("quarter")).cast("int"))
    edited = documents.join(heads, "doc_id").select("doc_id", "next_id", "text", F.concat(kept, "head").alias("edited"))
    keyed = edited.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "text", "edited")
    found = fingerprints.text_fingerprints(keyed, ["doc_id", "next_id", "n_chars", "edited_sha256"], ["text", "edited"]).checkpoint()
    after = found.select(F.col("doc_id").alias("next_id"), F.col("text_fingerprint").alias("next_fingerprint"))
    as_text = lambda c: F.lpad(F.hex(c), 16, "0")
    return found.join(after, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text("text_fingerprint").alias("fingerprint"), as_text("edited_fingerprint").alias("edited_fingerprint"),
        fingerprints.likeness(F.col("text_fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("text_fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its place when sources are interleaved by the square root of their sizes."""
    documents = _table(spark, tables, "documents").select("doc_id", "source")
    return mixing.mix_sources(documents, mixing.balanced_weights(documents))


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: key-like values, those taken for secrets, and where these stand (never the values themselves)."""
    forest = secrets.SecretForest(secrets.seed_findings(spark))
    found = secrets.find_secrets(_table(spark, tables, "documents").select("doc_id", "text"), forest)
    places = F.transform("secrets", lambda s: F.struct(s["start"].alias("start"), (s["start"] + F.length(s["value"])).alias("end"), s["score"].alias("score")))
    return found.select("doc_id", "n_candidates", F.size("secrets").cast("long").alias("n_secrets"), places.alias("secrets"))


def near_duplicates_of(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the size of its shingle set, its group of near-duplicates, and whether it is the one to keep."""
    found = near_duplicates.near_duplicate_groups(_table(spark, tables, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def texts_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, how many stand in passages that repeat anywhere, and a digest of the rest."""
    found = repeated_passages.without_repeated_passages(_table(spark, tables, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far apart the sources of each language are in their use of words, and the 50 words that each source overuses most."""
    return divergence.audit_sources(_table(spark, tables, "documents"), min_documents=30, smoothing=5, top_terms=50)


def conversation_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """The prefix trie of conversations, with the text that shared prompts save.

    The conversations get their openings from a template first: of every
    hundred, each takes up to five first turns of the lowest-numbered one.
    """
    own = conversation_trie.ordered_turns(_table(spark, tables, "conversations"))
    opening = F.pmod(F.crc32(F.col("conv_id").cast("string")), F.lit(6)).cast("int")
    return conversation_trie.prefix_trie(conversation_trie.with_template_openings(own, F.col("conv_id") - F.col("conv_id") % 100, opening))


def encoded_texts(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Per document: the number of tokens, and digests of the token ids and of the text decoded from them.

    ``tokenizer`` is a ``tokenizer.json`` file on the driver, by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        config = file.read()
    decoded = prefix_encoding.decode_ids(prefix_encoding.encode_texts(_table(spark, tables, "documents"), config), config)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
