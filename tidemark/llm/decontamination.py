"""Benchmark decontamination: verbatim passages of test items in training documents.

Each shard of the documents gets a suffix array: the places where a test
passage may begin, sorted by the words that follow.  Every test suffix is
looked up in it by binary search, and each place found is extended to the
longest verbatim match.  Documents with a match can then be removed.

The test items go to the executors in blocks of bounded size, and each shard
is searched for one block after the other, so documents are read once and
never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.words import LETTERS_DIGITS, chunks, runs_of, split_words

BLOCK_BYTES = 16 << 20
OPENING = 3          # words by which places that can begin no test passage are left out of the array
_MARKS = 22          # bits of an opening's hash that are looked up first

MATCH = T.ArrayType(T.StructType().add("item_id", "string").add("start", "long").add("end", "long"))
_MATCH = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class _Windows:
    """Test suffixes of at least ``length`` words, sorted by the hash of their opening words."""

    def __init__(self, length: int, at: np.ndarray, hashes: np.ndarray):
        self.length, self.opening = length, min(length, OPENING)
        openings = runs_of(hashes, self.opening)[at]
        order = np.argsort(openings, kind="stable")
        self.at, self.openings = at[order], openings[order]
        self.marks = np.zeros(1 << _MARKS, bool)
        self.marks[openings >> np.uint64(64 - _MARKS)] = True


class TestItems:
    """The words of a block of test items, and where their windows begin."""

    __test__ = False  # not a test class

    def __init__(self, item_ids: list[str], texts: list[str | None], window: int):
        words = split_words(pa.array(texts, pa.string()), LETTERS_DIGITS, lower=True)
        sizes = np.diff(words.bounds)
        self.item_ids, self.hashes, self.rows = np.array(item_ids, object), words.hashes, words.rows
        self.ends = words.bounds[1:][self.rows]
        left = self.ends - np.arange(len(self.rows))
        least = np.minimum(sizes, window)[self.rows]
        self.windows = [_Windows(int(n), np.flatnonzero((least == n) & (left >= n)), words.hashes) for n in np.unique(least)]


def _narrow(column: np.ndarray, low: np.ndarray, high: np.ndarray, value: np.ndarray, right: bool) -> np.ndarray:
    """Binary search for each value within its own sorted range of the column."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        found = column[np.minimum(middle, len(column) - 1)]
        below = open_ & ((found <= value) if right else (found < value))
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def find_matches(hashes: np.ndarray, ends: np.ndarray, bounds: np.ndarray, items: TestItems) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, end, test place) of all longest verbatim matches; ``ends`` is where each word's document ends."""
    found = [np.empty((0, 3), np.int64)]
    for windows in items.windows:
        n = windows.length
        openings = runs_of(hashes, windows.opening)
        places = np.flatnonzero(windows.marks[openings >> np.uint64(64 - _MARKS)])
        places = places[places + n <= ends[places]]
        if not len(places):
            continue
        # Test suffixes that share their opening words with a place of this shard.
        known = np.unique(openings[places])
        first, last = np.searchsorted(windows.openings, known), np.searchsorted(windows.openings, known, "right")
        tests = windows.at[_ranges(first, last)]
        if not len(tests):
            continue
        places = places[np.lexsort([hashes[places + d] for d in range(n - 1, -1, -1)])]  # the suffix array
        low, high = np.zeros(len(tests), np.int64), np.full(len(tests), len(places))
        for d in range(n):
            column, value = hashes[places + d], items.hashes[tests + d]
            low, high = _narrow(column, low, high, value, False), _narrow(column, low, high, value, True)
        test, place = np.repeat(tests, high - low), places[_ranges(low, high)]
        # Whoever also agrees one word earlier is part of a longer match.
        before = (items.rows[test - 1] == items.rows[test]) & (test > 0) & ~np.isin(place, bounds)
        before &= items.hashes[test - 1] == hashes[place - 1]
        test, place = test[~before], place[~before]
        size = np.full(len(test), n)
        growing = np.arange(len(test))
        while len(growing):
            t, p = test[growing] + size[growing], place[growing] + size[growing]
            growing, t, p = (x[(t < items.ends[test[growing]]) & (p < ends[place[growing]])] for x in (growing, t, p))
            growing = growing[items.hashes[t] == hashes[p]]
            size[growing] += 1
        found.append(np.stack([place, place + size, test], axis=1))
    return tuple(np.concatenate(found).T)


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers of the ranges first[i] to last[i], one range after the other."""
    sizes = last - first
    return np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64), sizes) + np.arange(sizes.sum())


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, window: int) -> Iterator[TestItems]:
    rows = benchmark.select(F.coalesce(F.col(id_column).cast("string"), F.lit("null")).alias("id"), F.col(text_column).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES)
    for k in range(count):
        block = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == k).collect()
        block.sort(key=lambda r: (r["id"], r["text"] or ""))
        yield TestItems([r["id"] for r in block], [r["text"] for r in block], window)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """All columns of ``documents``, ``n_words`` and ``matches``.

    Words are runs of letters and digits (and anything beyond ASCII), A-Z in
    lower case.  ``matches`` holds the longest verbatim matches of at least
    ``window`` words, as (item_id, start, end) in words of the document; an
    item with fewer words must match as a whole.  A null text has no words; an
    empty benchmark has no matches.  ``n_words`` and ``matches`` replace
    columns of these names.
    """
    rows = documents.drop("n_words", "matches").withColumns({"n_words": F.lit(0).cast("long"), "matches": F.array().cast(MATCH)})
    at, context = rows.columns.index(text_column), documents.sparkSession.sparkContext
    blocks = list(_blocks(benchmark, item_column, item_text_column, window)) or [TestItems([], [], window)]
    for block in blocks:
        rows = rows.mapInArrow(_search(context.broadcast(block), at), rows.schema)
    return rows


def _search(shared, at: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            sizes, lists = [], []
            for _, part in chunks(batch.column(at)):
                words = split_words(part, LETTERS_DIGITS, lower=True)
                rows = words.rows
                place, end, test = find_matches(words.hashes, words.bounds[1:][rows], words.bounds[:-1], items)
                row = rows[place]
                order = np.lexsort([test, end, place])
                place, end, test, row = (x[order] for x in (place, end, test, row))
                sizes.append(np.diff(words.bounds))
                lists.append(pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row, np.arange(len(part) + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(items.item_ids[items.rows[test]], pa.string()),
                                                pa.array(place - words.bounds[row]), pa.array(end - words.bounds[row])],
                                               fields=list(_MATCH.value_type))))
            if batch.num_rows:
                earlier = batch.column(batch.num_columns - 1)
                new = pa.concat_arrays(lists)
                if len(earlier.flatten()):
                    new = pa.array([a + b for a, b in zip(earlier.to_pylist(), new.to_pylist(), strict=True)], _MATCH)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(np.concatenate(sizes)), new], names=batch.schema.names)

    return search


def hit_words(matches: str = "matches") -> Column:
    """Number of words inside any match."""
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    zero = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(ordered, zero, lambda a, m: F.struct(
        (a["hit"] + F.greatest(F.lit(0).cast("long"), m["end"] - F.greatest(m["start"], a["upto"]))).alias("hit"),
        F.greatest(a["upto"], m["end"]).alias("upto")))["hit"]


def without_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents, unchanged, that share no passage with a test item."""
    return benchmark_matches(documents, benchmark, window).where(F.size("matches") == 0).select(documents.columns)
