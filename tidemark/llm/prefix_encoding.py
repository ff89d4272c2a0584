"""Byte-level BPE encoding and decoding of whole texts, with shared beginnings of words encoded once.

BPE has a useful property: cut an encoded word behind any of its tokens, and
what stands before the cut is the encoding of that beginning.  So the state of
a prefix is just the last token of its encoding, and the prefix without that
token has a state of its own.  In sorted words, those with a common beginning
stand together, so their trie itself is never built: one state per distinct
prefix is worked out from the states on the path to it, and each word's tokens
are read back along its path.  All prefixes of one length are worked out
together as arrays; the few long words are walked one after the other.

The last token of a prefix is the one that ends there and stays apart from
the token before it when the two are merged alone.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import chunks

# How the byte-level pre-tokenizer cuts a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KEPT_BYTES = 64 << 20  # of words whose tokens a worker remembers, counting 200 bytes for each word besides its text
KEPT_PAIRS = 1 << 17  # of tokens in long words known to join or to stay apart, about 250 bytes each
PAIR_SLOTS = 1 << 20  # for such pairs in other words, 8 bytes each; a new pair takes the place of an older one
LONG_WORD = 64  # bytes; longer words are walked one after the other
WORDS_TOGETHER = 1 << 15  # other words walked at once, up to 500 bytes each
DECODED_ROWS = 500  # rows whose tokens are put together at once
CHUNK_BYTES = 1 << 20  # of texts whose new words are walked together; a chunk's words take over ten times as much memory

_RARE = re.compile("[^\\0-\u0377]")  # below, every character has a category


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary: itself, or the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(hidden)) for b in range(256)]


def unknown_characters() -> re.Pattern:
    """Characters without a category in this Python's tables, which newer tables may call letters."""
    ranges, start = [], None
    for code in range(sys.maxunicode + 2):
        unknown = code <= sys.maxunicode and unicodedata.category(chr(code)) == "Cn"
        if unknown and start is None:
            start = code
        elif not unknown and start is not None:
            ranges.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return re.compile(f"[{''.join(ranges)}]")


def _read_back(states: list[int], sizes: list[int]) -> bytes:
    """The tokens of the last prefix as 32-bit numbers, found from its end to its start."""
    tokens, at = [], len(states)
    while at:
        tokens.append(states[at - 1])
        at -= sizes[at - 1]
    tokens.reverse()
    return array("i", tokens).tobytes()


class Decoder:
    """Decodes token ids as the tokenizer of a byte-level BPE ``tokenizer.json`` does."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        self._ids = {bytes(byte_of[c] for c in token): i for token, i in config["model"]["vocab"].items()}
        self._bytes = {i: token for token, i in self._ids.items()} | {t["id"]: t["content"].encode() for t in config["added_tokens"]}
        self._by_id = pa.array(map(self._bytes.get, range(max(self._bytes) + 1)), pa.binary())

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")

    def decode_rows(self, rows: pa.ListArray) -> pa.StringArray:
        """The text of each row's token ids, as ``decode`` gives it; a null row has none."""
        tokens = self._by_id.take(rows.flatten())
        if tokens.null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        starts = np.frombuffer(tokens.buffers()[1], np.int32) if len(tokens) else np.zeros(1, np.int32)
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(rows).fill_null(0).to_numpy())]).astype(np.int64)
        present = pc.is_valid(rows).buffers()[1] if rows.null_count else None
        joined = pa.Array.from_buffers(pa.binary(), len(rows), [present, pa.py_buffer(starts[bounds]), tokens.buffers()[2]])
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:  # some row is no UTF-8
            return pa.array([None if row is None else row.decode("utf-8", "replace") for row in joined.to_pylist()], pa.string())


class PrefixEncoder(Decoder):
    """Encodes and decodes texts as the tokenizer of a byte-level BPE ``tokenizer.json`` does."""

    def __init__(self, tokenizer_json: str):
        import regex
        from tokenizers import Tokenizer

        config = json.loads(tokenizer_json)
        split, model = config["pre_tokenizer"], config["model"]
        added = config["added_tokens"]
        if (split["type"] != "ByteLevel" or split["add_prefix_space"] or config["normalizer"] or model["type"] != "BPE"
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("only byte-level BPE without normalizer, prefix space or stripping tokens is supported")
        super().__init__(tokenizer_json)
        self._longest = max(map(len, self._ids))
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._rank, self._made = {}, {}
        for rank, (left, right) in enumerate(merges):
            made = model["vocab"][left + right]
            if made in self._made:
                raise ValueError("two merges make the same token")
            pair = model["vocab"][left], model["vocab"][right]
            self._rank[pair], self._made[made] = rank, (rank, *pair)
        self._special = {t["content"]: t["id"] for t in added}
        by_length = sorted(self._special, key=len, reverse=True)
        self._cut = re.compile(f"({'|'.join(map(re.escape, by_length))})") if added else None
        self._words = regex.compile(WORDS)
        self._unknown = unknown_characters()
        self._library = Tokenizer.from_str(tokenizer_json).pre_tokenizer
        self._edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self._apart = lru_cache(KEPT_PAIRS)(self._stay_apart)
        self._pairs = np.full(PAIR_SLOTS, -1)  # each twice its number, plus one if the tokens stay apart
        self._index_endings()
        self._kept: dict[str, bytes] = {}
        self._kept_bytes = 0

    def _index_endings(self) -> None:
        """Builds the trie of the tokens' bytes from last to first.

        A node's number is one more than the place of its key, which is made of
        its parent and its byte; node 0 is the root.
        """
        tokens = [token for token in self._ids if len(token) <= LONG_WORD]
        sizes = np.array([len(token) for token in tokens])
        letters = np.array([token[::-1] for token in tokens], f"S{LONG_WORD}").view(np.uint8).reshape(-1, LONG_WORD)
        nodes, keys, known = np.zeros(len(tokens), np.int64), [], 0
        for at in range(sizes.max()):
            longer = np.flatnonzero(sizes > at)
            found, which = np.unique(nodes[longer] * 256 + letters[longer, at], return_inverse=True)
            nodes[longer] = known + 1 + which
            keys.append(found)
            known += len(found)
        self._keys = np.concatenate([*keys, [np.iinfo(np.int64).max]])
        self._token_at = np.full(known + 2, -1, np.int32)
        self._token_at[nodes] = [self._ids[token] for token in tokens]

    def _edge_tokens(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that touch one edge of ``token`` while it is put together, each with the merge that uses it up."""
        found = self._edges.get((token, side))
        if found is None:
            found, part = [(token, float("inf"))], token
            while part in self._made:
                rank, *parts = self._made[part]
                part = parts[side]
                found.append((part, rank))
            self._edges[token, side] = found
        return found

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens in a row gives just these two tokens.

        They join if at some time the tokens on both sides of the border have a
        merge that comes before those that use them up.  Of equal merges the
        leftmost comes first.
        """
        nearest, ranks = self._edge_tokens(right, 0), self._rank
        for a, end_left in self._edge_tokens(left, 1):
            for b, end_right in nearest:
                rank = ranks.get((a, b))
                if rank is not None and rank < end_left and rank <= end_right:
                    return False
        return True

    def _last_token(self, word: bytes, end: int, states: list[int]) -> tuple[int, int]:
        """The last token of the first ``end`` bytes of ``word`` and its size, given the states of shorter prefixes.

        Only one token fits, so a likely one is tried first: the new byte alone.
        """
        ids, apart = self._ids, self._apart
        for size in (1, *range(min(end, self._longest), 1, -1)):
            token = ids.get(word[end - size:end])
            if token is not None and (size == end or apart(states[end - size - 1], token)):
                return token, size
        raise ValueError("the vocabulary lacks a byte")

    def _all_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_stay_apart`` for many pairs of tokens."""
        pairs = left.astype(np.int64) << 32 | right
        slots = (left * np.int64(40503) + right * np.int64(2654435761)) % PAIR_SLOTS
        known = self._pairs[slots]
        new = np.flatnonzero(known >> 1 != pairs)
        if len(new):
            distinct, which = np.unique(pairs[new], return_inverse=True)
            apart = [self._stay_apart(pair >> 32, pair & 0xFFFFFFFF) for pair in distinct.tolist()]
            known[new] = (distinct << 1 | np.array(apart))[which]
            self._pairs[slots[new]] = known[new]
        return (known & 1).astype(bool)

    def _encode_together(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """``encode_words`` for sorted words, one length of prefixes after the other."""
        lengths = np.array([len(word) for word in words])
        width = max(1, lengths.max())
        rows = np.array(words, f"S{width}").view(np.uint8).reshape(-1, width)
        differ = rows[1:] != rows[:-1]
        shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)  # bytes in common with the word before
        shared = np.concatenate([[0], np.minimum(shared, np.minimum(lengths[1:], lengths[:-1]))])
        letters = np.ascontiguousarray(rows.T)
        states = np.zeros((width + 1, len(words)), np.int32)  # last token of each word's prefix of each length
        sizes = np.zeros((width + 1, len(words)), np.uint8)
        for end in range(1, width + 1):
            first = left = np.flatnonzero((shared < end) & (lengths >= end))  # the first word with each prefix
            nodes = np.zeros(len(left), np.int64)
            for size in range(1, end + 1):
                keys = nodes * 256 + letters[end - size, left]
                at = np.searchsorted(self._keys, keys)
                if (self._keys[at] != keys).any():
                    raise ValueError("the vocabulary lacks a byte")
                nodes = at + 1
                tokens = self._token_at[nodes]
                fits = tokens >= 0
                if size < end:
                    fits[fits] = self._all_apart(states[end - size, left[fits]], tokens[fits])
                states[end, left[fits]], sizes[end, left[fits]] = tokens[fits], size
                left, nodes = left[~fits], nodes[~fits]
                if not len(left):
                    break
            others = np.flatnonzero(shared >= end)
            same = first[np.searchsorted(first, others) - 1]
            states[end, others], sizes[end, others] = states[end, same], sizes[end, same]
        steps, counts = [], np.zeros(len(words), np.int64)
        left, ends = np.flatnonzero(lengths), lengths[lengths > 0]
        while len(left):  # from the last token of each word to its first
            steps.append((left, states[ends, left]))
            counts[left] += 1
            ends = ends - sizes[ends, left]
            left, ends = left[ends > 0], ends[ends > 0]
        stops = np.cumsum(counts)
        tokens = np.empty(stops[-1], np.int32)
        for back, (which, found) in enumerate(steps, 1):
            tokens[stops[which] - back] = found
        joined, start = tokens.tobytes(), 0
        for word, stop in zip(words, (4 * stops).tolist(), strict=True):
            yield word, joined[start:stop]
            start = stop

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each distinct word with its tokens as 32-bit numbers."""
        words = sorted(words)
        short = [word for word in words if len(word) <= LONG_WORD]
        for first in range(0, len(short), WORDS_TOGETHER):
            yield from self._encode_together(short[first:first + WORDS_TOGETHER])
        if len(short) < len(words):
            yield from self._encode_in_turn(word for word in words if len(word) > LONG_WORD)

    def _encode_in_turn(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """``encode_words`` for sorted words, one word after the other."""
        ids, apart = self._ids, self._apart
        states, sizes = [], []  # last token and its size, for each prefix of the current word
        before = b""
        for word in words:
            depth, shared = 0, min(len(before), len(word))
            while depth < shared and before[depth] == word[depth]:
                depth += 1
            del states[depth:], sizes[depth:]
            size = sizes[-1] if depth else 0
            for end in range(depth + 1, len(word) + 1):
                size += 1
                token = ids.get(word[end - size:end])
                if token is None or (size < end and not apart(states[end - size - 1], token)):  # the likeliest token does not fit
                    token, size = self._last_token(word, end, states)
                states.append(token)
                sizes.append(size)
            yield word, _read_back(states, sizes)
            before = word

    def _split(self, text: str) -> list[str]:
        if _RARE.search(text) and self._unknown.search(text):
            return [text[a:b] for _, (a, b) in self._library.pre_tokenize_str(text)]
        return self._words.findall(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; special strings inside a text become their special tokens."""
        pieces = []
        for text in texts:
            parts = self._cut.split(text) if self._cut else [text]
            pieces.append(self._split(parts[0]) if len(parts) == 1 else
                          list(chain.from_iterable([p] if i % 2 else self._split(p) for i, p in enumerate(parts))))
        kept = self._kept
        if self._kept_bytes > KEPT_BYTES:
            kept.clear()
            self._kept_bytes = 0
        if not kept:
            kept.update({content: array("i", (i,)).tobytes() for content, i in self._special.items()})
        new = {word.encode(): word for word in set().union(*pieces) if word not in kept}
        for word, tokens in self.encode_words(new):
            kept[new[word]] = tokens
        self._kept_bytes += sum(map(len, new)) + 200 * len(new)
        return [np.frombuffer(b"".join(map(kept.__getitem__, words)), np.int32) for words in pieces]


@lru_cache(2)
def encoder_of(tokenizer_json: str) -> PrefixEncoder:
    """A Python worker keeps its encoder, and the words it has met, for all tasks it runs."""
    return PrefixEncoder(tokenizer_json)


@lru_cache(2)
def decoder_of(tokenizer_json: str) -> Decoder:
    """Decoding needs the tokens' bytes only, so its workers do without an encoder's tables."""
    return Decoder(tokenizer_json)


def encode_texts(documents: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids) of every row's whole text; a null or empty text has no ids.

    ``tokenizer_json`` is the content of a byte-level BPE ``tokenizer.json``
    (a few MB, sent once to each executor).  No begin or end tokens are added.
    Rows are not compared, so repeated rows, null ids and other columns do no
    harm.
    """
    rows = documents.select(F.col(id_column), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in batches:
            for first, part in chunks(batch.column(1), CHUNK_BYTES):
                ids = encoder.encode(part.to_pylist())
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))], names=[id_column, "ids"])

    return rows.mapInArrow(encode, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_json: str, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the text of its ids, special tokens included; null ids give null.

    A column of that name is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)
    kept = encoded.drop("decoded")
    names = [*kept.columns, "decoded"]
    at = names.index(ids_column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = decoder_of(shared.value)
        for batch in batches:
            for first in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(first, DECODED_ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, decoder.decode_rows(part.column(at))], names=names)

    schema = kept.withColumn("decoded", F.lit(None).cast("string")).schema
    return kept.mapInArrow(decode, schema)
