"""URL filter: explicit rules first, then a model of unwanted hosts and paths.

A rule names a host and the start of a path; it also holds for the host's
subdomains, and the longest fitting rule decides.  URLs without a rule are
judged by a logistic regression on hashed character n-grams of host and path,
trained from a small labelled table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALLOW, BLOCK = "allow", "block"
N_GRAMS = (3, 4, 5)
BUCKETS = 1 << 15

#: Words that mark hosts a text corpus does without, and words of ordinary sites.
UNWANTED_WORDS = ("casino", "poker", "bets", "betting", "jackpot", "slots", "pills", "viagra", "pharma-deals", "adult", "xxx",
                  "porn", "sex", "escort", "spam", "link-farm", "ads", "ad-track", "tracker", "click-bait", "cheap-loans",
                  "payday", "warez", "crack", "torrent", "free-money", "replica", "malware", "phishing", "lottery")
ORDINARY_WORDS = ("news", "blog", "docs", "wiki", "library", "museum", "school", "science", "travel", "cooking", "garden",
                  "history", "music", "weather", "city", "health", "sport", "research", "archive", "forum", "books",
                  "maps", "recipes", "community", "journal", "review", "support", "photo", "culture", "nature")


def seed_urls() -> list[tuple[str, int]]:
    """A small labelled table, (url, 1 if unwanted): each word above as a host of its own and within longer names."""
    shapes = ("https://{0}.example/", "http://www.{0}-online.example/page/7", "https://best-{0}.example/en/12.html",
              "http://m.{0}.example/de/3?ref=a", "https://the{0}.example/archive/2020")
    return [(shape.format(word), label) for label, words in ((0, ORDINARY_WORDS), (1, UNWANTED_WORDS))
            for word in words for shape in shapes]


def host(url: Column) -> Column:
    """What follows the first :// up to /, ?, # or the end, with A-Z in lower case; empty without one."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule, such as ``example.com/en/``, that fits; null if none does."""
    fits = []
    for rule in sorted((r for r, _ in rules), key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def n_grams(host: str, path: str) -> np.ndarray:
    """Buckets of the character n-grams of host and path, each marked with its part."""
    out = []
    for part, text in (("h", f".{host}."), ("p", path)):
        raw = text.encode("utf-8", "replace")
        out += [zlib.crc32(part.encode() + raw[i:i + n]) % BUCKETS for n in N_GRAMS for i in range(len(raw) - n + 1)]
    return np.unique(np.array(out, np.int64))


@dataclass
class UrlModel:
    weights: np.ndarray
    bias: float

    def unwanted(self, host: str, path: str) -> float:
        """Probability that a URL is unwanted; one without host and path gives no reason to block it."""
        at = n_grams(host, path)
        if not host and not path:
            return 0.0
        return float(1 / (1 + np.exp(-(self.bias + self.weights[at].sum() / np.sqrt(len(at) + 1)))))


def train_url_model(labelled: list[tuple[str, str, int]], epochs: int = 60, rate: float = 1.0, decay: float = 1e-4,
                    ordinary_share: float = 0.9, seed: int = 5) -> UrlModel:
    """Logistic regression by stochastic gradient descent on (host, path, 1 if unwanted) rows.

    Rows are weighted as if ``ordinary_share`` of all URLs were ordinary, so
    that a host unlike any labelled one is allowed.
    """
    model, rng = UrlModel(np.zeros(BUCKETS), 0.0), np.random.default_rng(seed)
    unwanted = np.mean([y for *_, y in labelled]) if labelled else 0.0
    weight = (ordinary_share / max(1 - unwanted, 1e-9), (1 - ordinary_share) / max(unwanted, 1e-9))
    rows = [(n_grams(h, p), y) for h, p, y in labelled]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(len(rows)):
            at, y = rows[k]
            scale = 1 / np.sqrt(len(at) + 1)
            error = weight[y] * (y - 1 / (1 + np.exp(-(model.bias + model.weights[at].sum() * scale))))
            model.weights[at] += step * (error * scale - decay * model.weights[at])
            model.bias += step * 0.1 * error
    return model


def fit_urls(labelled: DataFrame, most: int = 20_000) -> UrlModel:
    """Trains on a small table (url, unwanted 0 or 1); more than ``most`` rows are refused rather than cut."""
    rows = labelled.na.drop(subset=["url", "unwanted"]).select(
        host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), F.col("unwanted").cast("int")).limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"the labelled URL table has more than {most} rows")
    return train_url_model(sorted(tuple(r) for r in rows))


def judge_urls(pages: DataFrame, model: UrlModel, rules: list[tuple[str, str]], id_column: str = "page_id",
               url_column: str = "url", limit: float = 0.5) -> DataFrame:
    """(id, host, path, rule, score, verdict) for every row.

    ``rules`` are (host/path, allow or block) pairs, a hand-kept list.  The
    verdict is the longest fitting rule's; without one, ``block`` if the
    model's score is at least ``limit``.  A null URL and one without ``://``
    have empty host and path, no rule, score 0 and are allowed.
    """
    parts = pages.select(F.col(id_column), host(F.col(url_column)).alias("host"), path(F.col(url_column)).alias("path"))
    ruled = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    names = [*ruled.columns, "score", "verdict"]
    shared, verdicts = pages.sparkSession.sparkContext.broadcast(model), dict(rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = [shared.value.unwanted(h, p) for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            verdict = [verdicts[r] if r is not None else BLOCK if s >= limit else ALLOW
                       for r, s in zip(batch.column(3).to_pylist(), score, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64()), pa.array(verdict, pa.string())],
                                             names=names)

    return ruled.mapInArrow(judge, T.StructType([*ruled.schema, T.StructField("score", T.DoubleType()), T.StructField("verdict", T.StringType())]))
