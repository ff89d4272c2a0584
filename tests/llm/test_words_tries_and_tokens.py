"""Source divergence, the conversation trie and the prefix-sharing encoder against plain versions; all rows are made up for these tests."""

import hashlib
import os
import random
import re
import sys
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tidemark.llm import conversation_trie, divergence, jobs, prefix_encoding

DOCUMENTS = "doc_id long, text string, lang string, source string, value string, rank int"


def made_up_documents() -> list[tuple]:
    rng = random.Random(3)
    words = [rng.choice(["red", "Blau", "été", "o", "x" * 300]) + rng.choice("abcdefgh") * rng.randint(0, 2) for _ in range(90)]
    rows = []
    for i in range(260):
        text = " ".join(rng.choice(words[:10 + 4 * (i % 9)]) for _ in range(rng.randint(0, 60))) + rng.choice(["", "!", "7a@B"])
        rows.append((i, text, rng.choice(["en", "de", None]), rng.choice(["web", "news", None, "böoks", "wiki"]), "clash", 1))
    rows += [(300, None, "en", "silent", None, None), (301, "", None, None, None, None), (302, "alone here", "xx", "one", None, None),
             (303, "alone there", "xx", "two", None, None), (304, "only " * 5000, "en", "web", None, None), (304, "only " * 5000, "en", "web", None, None)]
    return rows


def expected_audit(rows: list[tuple], min_documents: int, smoothing: int, top: int) -> set[tuple]:
    occurrences, having, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        occurrences[lang, source].update(terms)
        having[lang].update(set(terms))
        langs[lang].add(source)
    out = set()
    for lang, sources in langs.items():
        kept = [t for t, n in having[lang].items() if n >= min_documents]
        whole = sum((occurrences[lang, s] for s in sources), Counter())

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + smoothing * len(kept)
            return {t: 1 + 10**9 * (counts[t] + smoothing) // total for t in kept}

        usual, of = shares(whole), {s: shares(occurrences[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(of[s][t] - of[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(usual[t] - of[s][t], t.encode()) for t in kept if occurrences[lang, s][t] and of[s][t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_source_audit(spark, monkeypatch):
    rows = made_up_documents()
    monkeypatch.setattr(divergence, "TERMS_PER_TASK", 20)  # several groups of terms for each language
    found = divergence.audit_sources(spark.createDataFrame(rows, DOCUMENTS).repartition(5), min_documents=8, smoothing=5, top_terms=6).collect()
    assert len(found) > 60 and {tuple(r) for r in found} == expected_audit(rows, 8, 5, 6) and len(set(found)) == len(found)
    assert divergence.audit_sources(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_source_audit_job(spark, sf001):
    rows = [(r.doc_id, r.text, r.lang, r.source) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert {tuple(r) for r in jobs.source_divergence(spark, sf001).collect()} == expected_audit(rows, 30, 5, 50)


def expected_trie(conversations: dict[int, tuple]) -> set[tuple]:
    """Nodes of {id: turns}; a turn is (role, text)."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(path[:-1] for path in members if path)
    saved, leaves = Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
            leaves[path[:depth]] += not children[path]
    ends = lambda path: ",".join(str(c) for c in members[path] if len(conversations[c]) == len(path))
    return {(convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), children[path], leaves[path], saved[path],
             hashlib.sha256(ends(path).encode()).hexdigest()) for path, convs in members.items()}


@pytest.mark.parametrize("turns_per_block", [1_000_000, 40])
def test_conversation_trie(spark, monkeypatch, turns_per_block):
    monkeypatch.setattr(conversation_trie, "TURNS_PER_BLOCK", turns_per_block)  # few turns: prefixes that cross several blocks
    monkeypatch.setattr(conversation_trie, "IDS_PER_ROW", 7)
    rng = random.Random(9)
    said = ["hello", "hé", "", None, "long " * 400]
    talks = {c: tuple((rng.choice(["user", None]), rng.choice(said[:2 + c % 4])) for _ in range(rng.randint(1, 6))) for c in range(150)}
    talks |= {c: talks[7] for c in range(200, 260)} | {500: (("user", "hello"),) * 300}
    rows = [(c, i if i else None, role, text, "clash") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    filled = {c: tuple((role or "", text or "") for role, text in turns) for c, turns in talks.items()}
    found = conversation_trie.prefix_trie(conversation_trie.ordered_turns(table)).collect()
    assert {tuple(r) for r in found} == expected_trie(filled) and len(found) == len(set(found))
    assert conversation_trie.prefix_trie(conversation_trie.ordered_turns(table.limit(0))).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_conversation_prefixes_job(spark, tables):
    import zlib

    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    own = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/conversations.parquet").collect():
        own[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", hashlib.md5((r.text or "").encode()).hexdigest(), r.text or ""))
    own = {c: [(t[2], t[4]) for t in sorted(turns)] for c, turns in own.items()}
    opening = {c: zlib.crc32(str(c).encode()) % 6 for c in own}
    rebuilt = {c: tuple(own.get(c - c % 100, [])[:opening[c]] + turns[opening[c]:]) for c, turns in own.items()}
    assert {tuple(r) for r in jobs.conversation_prefixes(spark, folder).collect()} == expected_trie(rebuilt)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_equals_the_library(tokenizer_file):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    parts = ["a", "ab", "aeé", "  \n\t", "-=_", "01", "\U00032000あᲉß'", "the <|endoftext|> of", " 's"]
    texts = ["".join(rng.choice(rng.choice(parts)) for _ in range(rng.randint(0, 60))) for _ in range(2000)]
    texts += ["a" * 3000, "<|endoftext|>x<|endoftext|>", "\x00\x1f\x7f", "".join(chr(rng.randint(33, 126)) for _ in range(9000)), "", "two words"]
    library = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = prefix_encoding.PrefixEncoder(file.read())
    for text, ids, expected in zip(texts, encoder.encode(texts), library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert ids.tolist() == expected.ids
        assert encoder.decode(ids.tolist()) == text


def test_new_words_take_little_memory(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = prefix_encoding.PrefixEncoder(file.read())
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=12)).encode() for _ in range(5000)]  # made up for the test
    encoder.encode(["warm up"])
    tracemalloc.start()
    try:
        assert sum(1 for _ in encoder.encode_words(words)) == 5000
        assert tracemalloc.get_traced_memory()[1] < 4 << 20
    finally:
        tracemalloc.stop()


def test_new_words_and_decoding_take_few_python_steps(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = prefix_encoding.PrefixEncoder(file.read())
    rng = random.Random(4)
    first, second = ([" " + "".join(rng.choices(["ab", "er", "on"], k=12)) for _ in range(4000)] for _ in range(2))  # made up for the test
    encoder.encode(first)
    calls = Counter()
    sys.setprofile(lambda frame, event, arg: calls.update([event]))
    try:
        ids = encoder.encode(second)
        encoded = sum(calls.values())
        rows = pa.array([i.tolist() for i in ids], pa.list_(pa.int32()))
        calls.clear()
        decoded = encoder.decode_rows(rows)
    finally:
        sys.setprofile(None)
    assert decoded.to_pylist() == second
    assert encoded < 40 * len(second) and sum(calls.values()) < 100  # a step for each of a word's 25 bytes takes over 100 calls


def test_words_with_common_beginnings(tokenizer_file, monkeypatch):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    texts = ["".join(rng.choices("a\x00\x01", k=rng.randint(1, 7))) for _ in range(300)]  # padding must not be taken for letters
    texts += ["ab" * n for n in range(1, 70)] + ["é中" * n for n in range(1, 30)] + ["-" * n for n in range(1, 140)]  # on both sides of a long word
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = prefix_encoding.PrefixEncoder(file.read())
    expected = Tokenizer.from_file(tokenizer_file).encode_batch(texts, add_special_tokens=False)
    assert [i.tolist() for i in encoder.encode(texts)] == [e.ids for e in expected]
    words = {text.encode() for text in texts}
    together = list(encoder.encode_words(words))
    monkeypatch.setattr(prefix_encoding, "WORDS_TOGETHER", 7)
    assert list(encoder.encode_words(words)) == together and len(together) == len(words)
    assert list(encoder.encode_words([])) == [] and list(encoder.encode_words([b""])) == [(b"", b"")]


def test_decoding_rows_equals_decoding_each(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        decoder = prefix_encoding.Decoder(file.read())
    half = [i for i in range(300) if "\ufffd" in decoder.decode([i])]  # parts of characters
    lists = [[64], None, [], half[:3], [50256, 64], [198, *half[5:9]], None]
    for rows in (pa.array(lists, pa.list_(pa.int32())), pa.array(lists, pa.list_(pa.int32())).slice(1, 4), pa.array([None, []], pa.list_(pa.int32()))):
        assert decoder.decode_rows(rows).to_pylist() == [None if ids is None else decoder.decode(ids) for ids in rows.to_pylist()]
    for wrong in (None, 60000, -1):
        with pytest.raises((ValueError, IndexError)):
            decoder.decode_rows(pa.array([[64, wrong]], pa.list_(pa.int32())))


def test_encoded_texts_job(spark, odd_dir, tokenizer_file):
    from tokenizers import Tokenizer

    library, sha = Tokenizer.from_file(tokenizer_file), lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    expected = {(i, len(e.ids), sha(",".join(map(str, e.ids))), sha(library.decode(e.ids, skip_special_tokens=False)))
                for (i, _), e in zip(rows, library.encode_batch([t for _, t in rows], add_special_tokens=False), strict=True)}
    assert {tuple(r) for r in jobs.encoded_texts(spark, odd_dir).collect()} == expected


def test_decoding_odd_rows(spark, tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        config = file.read()
    rows = spark.createDataFrame([(1, [64, 198]), (1, []), (None, None)], "doc_id long, ids array<int>")
    assert [r.decoded for r in prefix_encoding.decode_ids(rows, config).collect()] == ["a\n", "", None]
    nothing = prefix_encoding.encode_texts(rows.limit(0).selectExpr("doc_id", "'' text"), config)
    assert nothing.columns == ["doc_id", "ids"] and nothing.count() == 0
