"""Passages that repeat word for word, found as paths of a compacted De Bruijn graph.

Runs of k words are the graph's edges.  Most of them lie on paths without
branches, so only some are kept as anchors: of all edges inside a window of the
passage length, the one with the smallest hash.  All windows with the same
anchor form one stretch of text.  Equal windows have equal anchors, wherever
they stand.

Joins on the anchors then sort the stretches.  An anchor seen once lies on no
repeated path.  If all its stretches are equal, the path has no branch there
and repeats as a whole.  Where it branches, the windows of the differing
stretches are compared one by one at their places in the source texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import NOT_SPACE, Words, chunks, runs_of, spans_of, split_words

EDGE_WORDS = 10
PLACES = "array<struct<start:int,end:int>>"
_PLACES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _stretches(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, last window, anchor) of each stretch, as word positions of the chunk."""
    edge = min(EDGE_WORDS, window)
    hashes, rows = runs_of(words.hashes, edge), words.rows
    if len(words.hashes) < window:
        return (np.empty(0, np.int64),) * 3
    bits = np.uint64(max(1, int(len(hashes)).bit_length()))
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)  # ties go to the leftmost
    wide, need = 1, window - edge + 1
    while wide < need:  # minimum over twice as many edges, and at last over those of a window
        step = min(wide, need - wide)
        least = np.minimum(least[:-step], least[step:])
        wide += step
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    start = np.flatnonzero(rows[:len(anchor)] == rows[window - 1:])
    anchor = anchor[start]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (rows[start[1:]] != rows[start[:-1]])) if len(start) else np.empty(0, bool)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    return start[first], start[last], anchor[first]


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _list_stretches(batches: Iterator[pa.RecordBatch], window: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, part in chunks(batch.column(1)):
            words = split_words(part, NOT_SPACE, lower=False)
            first, last, anchor = _stretches(words, window)
            if not len(first):
                continue
            rows = words.rows[first]
            begin = words.bounds[rows]
            edges = runs_of(words.hashes, min(EDGE_WORDS, window))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows + row)), pa.array((first - begin).astype(np.int32)), pa.array((last + 1 - begin).astype(np.int32)),
                _signed(edges[anchor]), _signed(spans_of(words.hashes, first, last + window))], names=names)


def _flat(places: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all rows' places, as word positions of the chunk."""
    sizes = np.diff(places.offsets.to_numpy()) if len(places) else np.empty(0, np.int64)
    offset = np.repeat(bounds[:-1], sizes)
    flat = places.flatten()
    return tuple(np.minimum(flat.field(i).to_numpy(zero_copy_only=False) + offset, np.repeat(bounds[1:], sizes)) for i in (0, 1))


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether each position lies in any of the ranges."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def _list_windows(batches: Iterator[pa.RecordBatch], window: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The windows that begin in the given places of each text."""
    for batch in batches:
        for row, part in chunks(batch.column(1)):
            words = split_words(part, NOT_SPACE, lower=False)
            starts, ends = _flat(batch.column(2).slice(row, len(part)).fill_null([]), words.bounds)
            at = np.flatnonzero(_covered(starts, ends, len(words.hashes)))
            rows = words.rows[at]
            fits = at + window <= words.bounds[1:][rows]
            at, rows = at[fits], rows[fits]
            if len(at):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows + row)), pa.array((at - words.bounds[rows]).astype(np.int32)),
                    _signed(runs_of(words.hashes, window)[at]), _signed(spans_of(words.hashes, at, at + window))], names=names)


def _cut(batches: Iterator[pa.RecordBatch], window: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Removes the words of all windows that begin in the given places."""
    for batch in batches:
        for row, part in chunks(batch.column(1)):
            words = split_words(part, NOT_SPACE, lower=False)
            starts, ends = _flat(batch.column(2).slice(row, len(part)).fill_null([]), words.bounds)
            limit = words.bounds[np.searchsorted(words.bounds, starts, "right")] if len(starts) else starts
            gone = _covered(starts, np.minimum(ends + window - 1, limit), len(words.hashes))
            kept, rows = ~gone, words.rows
            sizes = words.ends - words.starts
            # The kept words' bytes, each word followed by one space, in one go.
            length = np.where(kept, sizes + 1, 0)
            offsets = np.concatenate([[0], np.cumsum(length)])
            source = np.repeat(words.starts[kept] - offsets[:-1][kept], length[kept]) + np.arange(offsets[-1])
            text = words.data[np.minimum(source, max(len(words.data) - 1, 0))] if offsets[-1] else np.empty(0, np.uint8)
            text[offsets[1:][kept] - 1] = 32
            lines, raw = offsets[words.bounds], text.tobytes()
            kept_text = [raw[a:max(a, b - 1)].decode("utf-8", "replace") for a, b in zip(lines[:-1].tolist(), lines[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, len(part)), pa.array(np.diff(words.bounds)),
                pa.array(np.bincount(rows[gone], minlength=len(part)).astype(np.int64)), pa.array(kept_text, pa.string())], names=names)


def without_repeated_passages(documents: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept) for every row: ``kept`` are the words left, joined by one space.

    Words are what white space separates.  Every word inside a run of
    ``window`` words that also begins anywhere else, in the same text or
    another, is removed, the first copy as well.  A null text has no words;
    texts shorter than the window keep theirs.  Ids should be unique: rows
    that share one, null included, share the places that are removed.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    # Listing the stretches anew is cheaper than storing them all: most anchors occur once and end here.
    stretches = texts.mapInArrow(lambda b: _list_stretches(b, window, ["id", "start", "end", "anchor", "path"]),
                                 f"id {kind}, start int, end int, anchor long, path long")
    anchors = stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    stretches = stretches.join(anchors, "anchor").select("id", "start", "end", "anchor", "path").checkpoint()
    paths = stretches.groupBy("anchor", "path").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("example"))
    branches = paths.groupBy("anchor").agg(F.count(F.lit(1)).alias("paths"))
    repeated = stretches.join(paths.join(branches, "anchor"), ["anchor", "path"])

    # Where an anchor has several paths, their windows are compared; of equal paths one document's stand for all.
    place = F.struct("start", "end")
    whole = F.col("copies") > 1
    open_ = (F.col("paths") > 1) & (~whole | F.col("id").eqNullSafe(F.col("example")))
    known = repeated.groupBy("id").agg(F.collect_list(F.when(whole, place)).alias("whole"),
                                       F.collect_list(F.when(open_, place)).alias("open"))
    same = lambda a, b: a["id"].eqNullSafe(b["id"])
    # The texts are needed twice below; both joins read the same shuffle of them.
    opened = known.where(F.size("open") > 0).select("id", "open")
    windows = (texts.join(opened, same(texts, opened)).select(texts["id"], "text", "open")
               .mapInArrow(lambda b: _list_windows(b, window, ["id", "start", "one", "two"]), f"id {kind}, start int, one long, two long"))
    twice = windows.groupBy("one", "two").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    single = windows.join(twice, ["one", "two"]).groupBy("id").agg(
        F.collect_list(F.struct("start", (F.col("start") + 1).alias("end"))).alias("single"))
    places = known.join(single, same(known, single), "left").select(
        known["id"], F.concat("whole", F.coalesce("single", F.array().cast(PLACES))).alias("places"))
    return (texts.join(places, same(texts, places), "left").select(texts["id"], "text", "places")
            .mapInArrow(lambda b: _cut(b, window, [id_column, "n_words", "n_removed", "kept"]), f"`{id_column}` {kind}, n_words long, n_removed long, kept string"))
