"""How far the sources of a language are apart in their use of words, over whole texts and all frequent terms.

A term's share in a source depends only on how often the source has it.  So
each source keeps, for every count, a bitset of the terms it has that often.
For two sources, the AND of two bitsets and its number of ones tell how many
terms have this pair of counts; times the distance of the two shares, summed
over all pairs of counts, that is the distance of the sources.  Terms that a
source lacks are the complement of its other bitsets.

Bitsets are 64 terms wide, and terms of like frequency share one: rare terms
have few counts, so few bitsets describe many of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1_000_000_000
TERMS_PER_TASK = 4096   # terms that are compared in one group
HELD_TERMS = 500_000    # distinct terms that a task counts before it passes the counts on

_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_COUNTS = "lang string, source string, term string, n bigint, documents bigint"


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    occurrences: dict[tuple[str, str], Counter] = {}
    documents: dict[tuple[str, str], Counter] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), seen in occurrences.items():
            having = documents[lang, source]
            terms = [b"", *seen]  # the empty term says that the group occurs
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                 pa.array([0, *seen.values()], pa.int64()), pa.array([0, *map(having.__getitem__, seen)], pa.int64())],
                names=["lang", "source", "term", "n", "documents"])
        occurrences.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*batch.columns):
            group = lang.as_py(), source.as_py()
            words = text.as_buffer().to_pybytes().translate(_TERM_BYTES).split()
            occurrences.setdefault(group, Counter()).update(words)
            documents.setdefault(group, Counter()).update(set(words))
        if sum(map(len, occurrences.values())) > HELD_TERMS:
            yield from counted()
    yield from counted()


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences of each term in each source, and in how many of its documents.

    Terms are runs of letters and of all characters beyond ASCII, with A-Z
    lower-cased.  Null texts, languages and sources count as empty.  Every
    group has a row with the empty term and zeros, also one without terms.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return (texts.mapInArrow(_count_batches, _COUNTS).groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def _joint_distances(source: np.ndarray, share: np.ndarray, bits: np.ndarray, n_sources: int) -> np.ndarray:
    """Distances of all pairs of sources over the terms of one bitset; rows are sorted by source, one for each count."""
    out = np.zeros((n_sources, n_sources), np.int64)
    firsts = np.searchsorted(source, np.arange(n_sources + 1))
    for one in range(n_sources - 1):
        mine, rest = slice(firsts[one], firsts[one + 1]), slice(firsts[one + 1], None)
        joint = np.bitwise_count(bits[mine, None] & bits[rest]).astype(np.int64)
        gaps = np.abs(share[mine, None] - share[rest])
        out[one, one + 1:] = np.add.reduceat((joint * gaps).sum(axis=0), firsts[one + 1:-1] - firsts[one + 1])
    return out


def _compare_group(table: pa.Table) -> pa.Table:
    """Distances of a language's sources over one share of its terms.

    Rows with a null term list the sources with the share of a term they lack.
    """
    column = lambda name: table.column(name).combine_chunks()
    term = column("term")
    listed = np.asarray(term.is_null())
    names = column("source")
    order = np.flatnonzero(listed)
    sources = names.take(pa.array(order)).to_pylist()
    place = {s: i for i, s in enumerate(sources)}
    share = np.asarray(column("share"))
    absent, n_sources = share[order], len(sources)
    rows = np.flatnonzero(~listed)
    total = np.zeros((n_sources, n_sources), np.int64)
    if len(rows):
        source = np.array([place[s] for s in names.take(pa.array(rows)).to_pylist()])
        ids = np.asarray(term.take(pa.array(rows)).dictionary_encode().indices)
        frequency = np.zeros(ids.max() + 1, np.int64)
        frequency[ids] = np.asarray(column("frequency"))[rows]
        slots = np.empty(len(frequency), np.int64)
        slots[np.argsort(-frequency, kind="stable")] = np.arange(len(frequency))
        slot, share = slots[ids], share[rows]
        bitset, bit = slot >> 6, np.uint64(1) << (slot & 63).astype(np.uint64)
        order = np.lexsort((share, source, bitset))
        bitset, source, share, bit = bitset[order], source[order], share[order], bit[order]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(bitset) != 0) | (np.diff(source) != 0) | (np.diff(share) != 0)]))
        bitset, source, share, bits = bitset[new], source[new], share[new], np.bitwise_or.reduceat(bit, new)
        bounds = np.searchsorted(bitset, np.arange((len(frequency) + 63) // 64 + 1))
        for i in range(len(bounds) - 1):
            part = slice(bounds[i], bounds[i + 1])
            used = min(64, len(frequency) - 64 * i)
            lacking = np.full(n_sources, (1 << used) - 1, np.uint64)
            np.bitwise_and.at(lacking, source[part], ~bits[part])
            who = np.concatenate([source[part], np.arange(n_sources)])
            by_source = np.argsort(who, kind="stable")
            total += _joint_distances(who[by_source], np.concatenate([share[part], absent])[by_source],
                                      np.concatenate([bits[part], lacking])[by_source], n_sources)
    one, other = np.triu_indices(n_sources, 1)
    listed_sources, lang = pa.array(sources, pa.string()), table.column("lang")[0].as_py()
    return pa.table({"lang": pa.array([lang] * len(one), pa.string()), "one": listed_sources.take(pa.array(one)),
                     "other": listed_sources.take(pa.array(other)), "value": pa.array(total[one, other], pa.int64())})


def audit_sources(documents: DataFrame, min_documents: int = 30, smoothing: int = 5, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): each source against the others of its language, and its overused terms.

    A language keeps the terms that at least ``min_documents`` of its documents
    have.  A term's share is 1 + floor(10^9 (n + smoothing) / (N + smoothing V))
    for n occurrences, N those of all V kept terms.  Part ``pair`` has a row for
    each other source with the summed distance of all shares; part ``term``
    has the ``top_terms`` terms whose share in the source exceeds that in the
    language most.  Ranks count from 1, by falling value, then by item.

    Null texts, languages and sources count as empty; a language without kept
    terms has distances of 0; a table without rows gives none.  Repeated rows
    count as often as they occur, and other columns are not read.
    """
    counts = term_counts(documents.select("lang", "source", "text")).checkpoint()
    terms = counts.where("term <> ''")
    frequent = (terms.groupBy("lang", "term").agg(F.sum("n").alias("frequency"), F.sum("documents").alias("documents"))
                .where(F.col("documents") >= min_documents).drop("documents").checkpoint())
    langs = (counts.select("lang").distinct()
             .join(frequent.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("frequency").alias("of_lang")), "lang", "left")
             .fillna(0, ["kept", "of_lang"]).withColumn("parts", F.ceil(F.col("kept") / TERMS_PER_TASK).cast("int")))
    kept = terms.join(frequent, ["lang", "term"]).drop("documents")
    groups = (counts.where("term = ''").select("lang", "source")
              .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("of_source")), ["lang", "source"], "left")
              .fillna(0, ["of_source"]).join(langs, "lang").checkpoint())

    def share(n, total):
        scaled = F.lit(SCALE).cast("decimal(10,0)") * (n + F.lit(smoothing)).cast("decimal(20,0)")  # beyond 64 bits from 9 billion on
        divisor = (total + F.lit(smoothing) * F.col("kept")).cast("decimal(20,0)")
        return F.when(divisor > 0, F.call_function("div", scaled, divisor) + 1).otherwise(0)

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "frequency", share(F.col("n"), F.col("of_source")).alias("share"),
        share(F.col("frequency"), F.col("of_lang")).alias("usual"),
        F.pmod(F.xxhash64("term"), F.greatest("parts", F.lit(1))).alias("part"))
    sources = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("bigint").alias("frequency"),
                            share(F.lit(0), F.col("of_source")).alias("share"),
                            F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("parts") - 1, F.lit(0)).cast("bigint"))).alias("part"))
    distances = (shares.drop("usual").unionByName(sources).groupBy("lang", "part")
                 .applyInArrow(_compare_group, "lang string, one string, other string, value bigint")
                 .groupBy("lang", "one", "other").agg(F.sum("value").alias("value")))
    both = F.inline(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")),
                            F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    pairs = distances.select("lang", "value", both)
    overused = shares.where("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))

    ranking = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = lambda rows, part: rows.withColumn("rank", F.row_number().over(ranking)).select(
        "lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("bigint").alias("value"), "rank")
    return ranked(pairs, "pair").unionByName(ranked(overused, "term").where(F.col("rank") <= top_terms))
