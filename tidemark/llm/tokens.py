"""Token counts of whole texts by a compiled finite-state tokenizer.

A byte-level BPE tokenizer is a deterministic transducer in two parts.  The
splitter reads one character at a time and says where a new piece begins; its
twelve states are compiled to a table.  The pieces' transducer has a state for
each piece read so far, and the transition that ends a piece emits its number
of tokens; these transitions are compiled from the tokenizer's merges when
they are first taken.

The splitter does not run character by character: a text is cut into chunks,
all chunks advance together from every state, and the resulting state maps
compose in a parallel prefix scan, which gives the state each chunk really
starts in.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import chunks, mix, spans_of

# Character classes.
END, LETTER, NUMBER, OTHER, SPACE, BLANK, QUOTE, STMD, RV, E, ELL = range(11)
_LETTERS = (LETTER, STMD, RV, E, ELL)
# States: at a piece's start, in a run of one class, in one or more white-space characters of which
# the last is a space or another one, and inside or behind a contraction such as 's or 've.
START, IN_L, IN_N, IN_O, SP1, SPN, WS1, WSN, QUO, QUO_RV, QUO_L, DONE = range(12)
HERE, BEFORE = 1, 2  # a piece begins at this character, at the one before it

CHUNK = 256
MAX_PIECES = 400_000


def _first(cls: int) -> int:
    """State after a character that begins a piece."""
    return {END: START, NUMBER: IN_N, OTHER: IN_O, SPACE: SP1, BLANK: WS1, QUOTE: QUO}.get(cls, IN_L)


def _after_space(cls: int) -> int:
    """A space joins the piece behind it; a quote there is no contraction."""
    return IN_O if cls == QUOTE else _first(cls)


def _step(state: int, cls: int) -> tuple[int, int]:
    white = cls in (SPACE, BLANK)
    if state in (QUO_RV, QUO_L):
        if (state, cls) in ((QUO_RV, E), (QUO_L, ELL)):
            return DONE, 0
        after, emitted = _step(IN_L, cls)
        return after, emitted | BEFORE
    if cls == END or state in (START, DONE):
        return _first(cls), HERE
    if state == QUO:
        if cls in (STMD, RV, ELL):
            return {STMD: DONE, RV: QUO_RV, ELL: QUO_L}[cls], 0
        return (IN_O, 0) if cls in (OTHER, QUOTE) else (_first(cls), HERE)
    if state in (SP1, SPN, WS1, WSN):
        if white:
            return (SPN if cls == SPACE else WSN), 0
        many = BEFORE if state in (SPN, WSN) else 0
        return (_after_space(cls), many) if state in (SP1, SPN) else (_first(cls), HERE | many)
    same = {IN_L: cls in _LETTERS, IN_N: cls == NUMBER, IN_O: cls in (OTHER, QUOTE)}[state]
    return (state, 0) if same else (_first(cls), HERE)


_NEXT, _EMITS = (np.array(x, np.uint8) for x in zip(*(_step(s, c) for s in range(12) for c in range(11)), strict=True))


def _character_classes() -> np.ndarray:
    out = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    kinds = {"L": LETTER, "N": NUMBER, "Z": BLANK}
    for code in range(sys.maxunicode + 1):
        kind = kinds.get(unicodedata.category(chr(code))[0])
        if kind:
            out[code] = kind
    out[[*range(9, 14), 0x85]] = BLANK
    out[[ord(c) for c in "stmd"]] = STMD
    out[[ord(c) for c in "rv"]] = RV
    out[[ord(" "), ord("'"), ord("e"), ord("l")]] = [SPACE, QUOTE, E, ELL]
    return out


def piece_starts(classes: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each character, for texts that each end with END."""
    n = len(classes)
    rows = max(1, -(-n // CHUNK))
    padded = np.zeros(rows * CHUNK, np.uint8)
    padded[:n] = classes
    columns = np.ascontiguousarray(padded.reshape(rows, CHUNK).T)
    maps = np.repeat(np.arange(12, dtype=np.uint8)[:, None], rows, axis=1)
    for column in columns:
        maps = _NEXT[maps * np.uint8(11) + column]
    hop = 1
    while hop < rows:  # maps[:, i] becomes the map of all chunks up to i
        maps[:, hop:] = np.take_along_axis(maps[:, hop:], maps[:, :-hop], axis=0)
        hop *= 2
    state = np.concatenate([[START], maps[START, :-1]]).astype(np.uint8)
    emitted = np.empty_like(columns)
    for i, column in enumerate(columns):
        at = state * np.uint8(11) + column
        emitted[i], state = _EMITS[at], _NEXT[at]
    emitted = emitted.T.reshape(-1)[:n]
    begins = (emitted & HERE) > 0
    begins[:-1] |= (emitted[1:] & BEFORE) > 0
    return begins


def _byte_letters() -> dict[int, int]:
    """Byte-level BPE writes each byte as a printable character: itself, or the next one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {b: 256 + i for i, b in enumerate(hidden)}


class TokenCounter:
    """Counts tokens of many texts at once, as the tokenizer of a ``tokenizer.json`` gives them."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        config = json.loads(tokenizer_json)
        split = config["pre_tokenizer"]
        if split["type"] != "ByteLevel" or split["add_prefix_space"] or config["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers without normalizer and prefix space are compiled")
        self._merges = Tokenizer.from_str(tokenizer_json).model
        self._special = [t["content"] for t in config["added_tokens"]]
        self._letters = _byte_letters()
        self._classes = _character_classes()
        self._emits: dict[int, int] = {}

    def count(self, texts: list[str]) -> np.ndarray:
        joined = "\n".join(texts) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts])
        classes = self._classes[codes]
        classes[ends - 1] = END
        specials = []
        for special in self._special:
            at = joined.find(special)
            while at >= 0:
                classes[at:at + len(special)] = END
                specials.append(at)
                at = joined.find(special, at + len(special))
        starts = np.flatnonzero(piece_starts(classes))
        tokens = np.zeros(len(starts), np.int64)
        real = classes[starts] != END
        stops = np.append(starts[1:], len(codes))
        tokens[real] = self._tokens(joined, codes, starts[real], stops[real])
        out = np.bincount(np.searchsorted(ends, starts, "right"), tokens, len(texts)).astype(np.int64)
        np.add.at(out, np.searchsorted(ends, specials, "right"), 1)
        return out

    def _tokens(self, text: str, codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Tokens emitted at the end of each piece."""
        if not len(starts):
            return np.empty(0, np.int64)
        values = mix(codes.astype(np.uint64) + np.uint64(1))
        hashes, first, which = np.unique(spans_of(values, starts, stops),
                                         return_index=True, return_inverse=True)
        if len(self._emits) > MAX_PIECES:
            self._emits.clear()
        emits = self._emits
        counts = np.empty(len(hashes), np.int64)
        for i, (key, at) in enumerate(zip(hashes.tolist(), first.tolist(), strict=True)):
            found = emits.get(key)
            if found is None:
                piece = text[starts[at]:stops[at]].encode("utf-8", "surrogatepass").decode("latin-1")
                found = emits[key] = len(self._merges.tokenize(piece.translate(self._letters)))
            counts[i] = found
        return counts[which]


def count_tokens(documents: DataFrame, tokenizer_json: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every row's whole text; a null text is empty and has no tokens.

    ``tokenizer_json`` is the content of a byte-level BPE ``tokenizer.json``
    (a few MB, sent once to each executor).  No begin or end tokens are
    added; special strings inside a text count as one token each.  Rows are
    not compared, so repeated ids, null ids and other columns do no harm.
    """
    rows = documents.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = rows.schema[0].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or TokenCounter(shared.value)
            text = batch.column(1).fill_null("")
            found = [counter.count(part.to_pylist()) for _, part in chunks(text)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(text).cast(pa.int64()),
                 pa.array(np.concatenate(found) if found else np.empty(0, np.int64))],
                names=[id_column, "n_bytes", "n_tokens"])

    return rows.mapInArrow(count, f"`{id_column}` {id_type}, n_bytes bigint, n_tokens bigint")
