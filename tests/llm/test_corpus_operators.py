"""Corpus operators against plain Python versions, on small rows made up for these tests."""

import hashlib
import os
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.llm import (decontamination, fingerprints, languages, mixing, near_duplicates, personal_data,
                          repeated_passages, secrets, tokens, urls)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


def made_up_texts() -> list[str | None]:
    """Plain texts, copies, near copies, shared passages, and odd ones: null, empty, blank, one word, very long."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    texts: list[str | None] = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(60)]
    passage = " ".join(word() for _ in range(45))
    for i in range(8):
        texts.append(f"{texts[i]} {passage}\n{texts[i + 9]}")
    for i in range(20, 30):
        changed = texts[i].split()
        changed[len(changed) // 2] = "Changed"
        texts += [" ".join(changed), texts[i]]
    return texts + [None, None, "", " \n\t ", "one", "one", "ONE", "two words", "same " * 90, " ".join(word() for _ in range(20_000))]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", None, "clash") for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_benchmark_matches(spark, documents, rows):
    texts = {r[0]: r[1] for r in rows}
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    items = [(1, " ".join(find(texts[3])[2:15])), (2, (texts[60] or "").translate(UPPER)), (3, "one"), (3, "one"), (4, None), (5, ""), (None, "two, words!")]
    found = {r.doc_id: r for r in decontamination.benchmark_matches(documents, spark.createDataFrame(items, "item_id long, text string"))
             .select("doc_id", "n_words", decontamination.hit_words().alias("hit"), F.transform("matches", lambda m: m["item_id"]).alias("items")).collect()}
    windows = {}
    for item, text in items:
        words = find(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add("null" if item is None else str(item))
    for doc, text in texts.items():
        words, hit, names = find(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found_items := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    names |= found_items
        assert (found[doc].n_words, found[doc].hit, set(found[doc]["items"])) == (len(words), len(hit), names), doc


def test_benchmark_of_no_items_and_table_of_no_rows(spark, documents, nothing):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.without_benchmark(documents, empty).count() == documents.count()
    assert decontamination.without_benchmark(nothing, empty).collect() == []


def test_near_duplicate_groups(documents, rows, nothing):
    sets = {}
    for doc, text, *_ in rows:
        words = SPACED.findall((text or "").translate(LOWER))
        sets[doc] = {tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())
    root = {d: d for d in sets}
    for _ in range(4):
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert found == {d: (len(sets[d]), root[d]) for d in sets}
    assert near_duplicates.near_duplicate_groups(nothing).collect() == []


def test_near_duplicates_hidden_among_texts_of_one_template(spark):
    rng = random.Random(4)
    words = lambda n: " ".join(f"{rng.randrange(1 << 40):x}" for _ in range(n))
    template = words(120)
    texts = [f"{template} {words(8 if i in (300, 450) else 16)}" for i in range(800)]   # only the two short ones are alike enough
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id != r.component_id} == {450: 300}


def test_near_duplicates_among_edited_copies_of_one_text(spark):
    """Most copies lie just beyond the limit from each other; groups must equal those of comparing all pairs."""
    rng, texts = random.Random(3), []
    for _ in range(250):
        words = [f"w{i}" for i in range(150)]
        for place in rng.sample(range(150), rng.choice((1, 3, 4, 5))):
            words[place] = f"x{rng.randrange(40)}"
        texts.append(words)
    sets = [{tuple(w[i:i + 5]) for i in range(146)} for w in texts]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string"), 5, 80)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(root))


def test_repeated_passages(documents, rows, nothing):
    words = {d: SPACED.findall(t or "") for d, t, *_ in rows}
    seen = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    found = {r.doc_id: r for r in repeated_passages.without_repeated_passages(documents).collect()}
    for doc, w in words.items():
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (found[doc].n_words, found[doc].n_removed, found[doc].kept) == (len(w), len(gone), kept), doc
    assert repeated_passages.without_repeated_passages(nothing).collect() == []


def test_token_counts_equal_the_library(spark, documents, rows, nothing):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    reference, rng = Tokenizer.from_str(tokenizer), random.Random(2)
    parts = [*"ab'srvetlmd  \n\t é9٣,!", "<|endoftext|>", "'re", "'ll", "漢", "\u3000"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)]
    assert tokens.TokenCounter(tokenizer).count(texts).tolist() == [len(e.ids) for e in reference.encode_batch(texts, add_special_tokens=False)]
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokens.count_tokens(documents, tokenizer).collect()}
    assert found == {d: (len((t or "").encode()), len(reference.encode(t or "", add_special_tokens=False).ids)) for d, t, *_ in rows}
    assert tokens.count_tokens(nothing, tokenizer).collect() == []


def test_fingerprints(spark, documents, rows, nothing):
    found = {r.doc_id: r.text_fingerprint for r in fingerprints.text_fingerprints(documents, ["doc_id"], ["text"]).collect()}
    by_text = {}
    for doc, text, *_ in rows:
        assert by_text.setdefault(text or "", found[doc]) == found[doc]
    assert by_text[""] == 0 and len(found) == len(rows)
    assert fingerprints.text_fingerprints(nothing, ["doc_id"], ["text"]).collect() == []
    rng = random.Random(1)
    values = [rng.getrandbits(64) - (1 << 63) for _ in range(50)]
    values += [v ^ sum(1 << b for b in rng.sample(range(62), k)) for v in values[:20] for k in (1, 3, 4)]
    table = spark.createDataFrame([(v,) for v in [*values, values[0], None]], "fingerprint long")
    close = {(r.query, r.fingerprint) for r in fingerprints.near_fingerprints(table, table).collect()}
    assert close == {(a, b) for a in values for b in values if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3}
    ids = spark.createDataFrame([(5,), (1,), (9,), (9,), (None,)], "id long")
    assert {tuple(r) for r in fingerprints.next_ids(ids, "id").collect()} == {(1, 5), (5, 9), (9, 1)}


def test_mix_stays_within_one_block_of_the_weights(spark, nothing):
    table = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 != 0, "big").when(F.col("id") % 2 == 0, "small").alias("source"))
    weights = {"big": 0.5, "small": 0.3, "": 0.2}
    placed = mixing.mix_sources(table, weights, block_rows=10).collect()
    assert len(placed) == 4000 == len({r.doc_id for r in placed})
    assert len({(r.mix_slot, r.mix_place) for r in placed}) == 4000
    taken, slots = Counter(), sorted({(r.mix_slot, r.source or "") for r in placed if r.in_mix})
    assert [s for s, _ in slots] == list(range(len(slots))) and len(slots) > 100
    for n, (_, source) in enumerate(slots, 1):
        taken[source] += 1
        assert all(abs(taken[s] - w * n) < 1 for s, w in weights.items())
    assert mixing.mix_sources(nothing, {}).collect() == []
    with pytest.raises(ValueError, match="without a weight"):
        mixing.mix_sources(table, {"big": 1.0})


def test_mix_keeps_uneven_weights_over_a_long_table(spark):
    table = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "big").otherwise(
        F.concat(F.lit("s"), F.col("id") % 19)).alias("source"))
    weights = mixing.balanced_weights(table)
    placed = mixing.mix_sources(table, weights, block_rows=5).where("in_mix").select("source", "mix_slot").distinct().orderBy("mix_slot").collect()
    taken, total = Counter(), sum(weights.values())
    assert [r.mix_slot for r in placed] == list(range(len(placed))) and len(placed) > 3000
    for n, r in enumerate(placed, 1):
        taken[r.source] += 1
        assert all(abs(taken[s] - w / total * n) < 1 for s, w in weights.items())


def test_mix_of_many_sources(spark):
    table = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 1500).cast("string").alias("source"))
    placed = mixing.mix_sources(table, mixing.balanced_weights(table), block_rows=1).collect()
    assert len({(r.mix_slot, r.mix_place) for r in placed}) == 3000


def test_languages_on_held_out_texts(spark, nothing):
    words = {"aa": "the of and that with from this have", "bb": "der die und nicht ein mit sich auf", "cc": "que los para una por con como más"}
    rng = random.Random(3)
    texts = [(i, " ".join(rng.choices(words[lang].split(), k=rng.randint(3, 30))), lang) for i in range(300) for lang in words]
    model = languages.train_language_model([t for _, t, _ in texts[:600]], [lang for *_, lang in texts[:600]])
    odd = [(None, None, "x"), (1, "", "x"), (2, "12 + 34 = 46", "x")]
    found = languages.identify_languages(spark.createDataFrame([*texts[600:], *odd], "doc_id long, text string, score string"), model).collect()
    assert sum(r.lang_pred == lang for r, (*_, lang) in zip(found, texts[600:], strict=False)) >= 297
    assert [(r.lang_pred, r.score, r.rejected) for r in found[300:]] == [("und", 0.0, True)] * 3
    assert languages.identify_languages(nothing, languages.fit_languages(nothing, F.lit(True))).collect() == []


def test_strict_personal_data_equals_plain_patterns(spark, nothing):
    email, ip = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(6)
    for letters in ("ab.@-1 +%é", "12. -+(3"):
        for _ in range(5000):
            text = "".join(rng.choices(letters, k=rng.randint(0, 40)))
            found = personal_data.strict_spans(text)
            assert found["email"] == [m.span() for m in email.finditer(text)]
            assert found["ip"] == [m.span() for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    # Made-up numbers: the card number is the usual test value and the phone numbers are fictional.
    texts = [f"call +1 (555) 555-01{i:02} or mail a{i}@example.com, card 4111 1111 1111 1111, ref 20{i:02}-1234567" for i in range(60)]
    model = personal_data.train_span_model(texts)
    joined = "ring +1 (555) 555-0123 4111111111111111 today"
    assert personal_data.strict_spans(joined)["phone"] == [] and any(k == "phone" or k == "card" for k, *_ in personal_data.candidates(joined))
    table = spark.createDataFrame([(1, texts[0]), (None, None), (3, "")], "doc_id long, text string")
    found = personal_data.find_personal_data(table, model).collect()
    assert [s["kind"] for s in found[0]["strict"]] == ["email", "card", "phone"] and found[1]["strict"] == found[2]["added"] == []
    assert personal_data.find_personal_data(nothing, personal_data.fit_spans(nothing)).collect() == []


def test_loose_personal_data_is_added():
    # Made-up people: the phone numbers are fictional and the card number is the usual test value.
    texts = [f"call +1 (555) 555-01{i % 100:02} or mail a{i}@example.com, card 4111 1111 1111 1111, thanks" for i in range(600)]
    model = personal_data.train_span_model(texts)
    added = lambda text: [text[s:e] for _, s, e in model.added(text, personal_data.strict_spans(text))]
    for loose in ("(555) 010-1234", "555-010-1234", "name(at)example.org", "4111.1111.1111.1111"):
        assert added(f"call or mail {loose}, thanks") == [loose]
    for harmless in ("2024-03-15", "2024-1234567", "4111.1111.1111.1112"):
        assert added(f"call or mail {harmless}, thanks") == []


def test_secrets(spark, nothing):
    forest = secrets.SecretForest(secrets.seed_findings(spark))
    value = hashlib.sha256(b"made up for this test").hexdigest()[:40]
    texts = [f'the token = "{value}" and again {value}.', f"see commit {value} for more", "paid with 4111111111111111", None, "", "x" * 50_000 + "1"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(table, forest).withColumn("clean", secrets.redacted(F.col("text"), F.col("secrets"))).orderBy("doc_id").collect()
    assert [len(r.secrets) for r in found[:5]] == [2, 0, 0, 0, 0] and [r.clean for r in found[1:5]] == texts[1:5]
    assert found[0].clean == 'the token = "[SECRET]" and again [SECRET].'
    assert secrets.find_secrets(nothing, forest).collect() == []


def test_secrets_at_every_place(spark):
    forest = secrets.SecretForest(secrets.seed_findings(spark))
    value = hashlib.sha256(b"also made up for this test").hexdigest()[:40]
    text = f'é see commit {value} and then token = "{value}".'
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), forest).first()
    assert [(s.value, s.start) for s in found.secrets] == [(value, m.start()) for m in re.finditer(value, text)]


def test_assigned_passwords(spark):
    forest = secrets.SecretForest(secrets.seed_findings(spark))
    # All passwords are made up for this test.
    texts = ["login with password=Winter2024! today, Winter2024! again", "password: hunter22", 'the pwd = "qzvkwmxh"', 'passphrase = "correct horse battery staple"',
             "password: required", "access: public", "author: Johnson"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(table, forest).withColumn("clean", secrets.redacted(F.col("text"), F.col("secrets"))).orderBy("doc_id").collect()
    assert [r.clean for r in found] == ["login with password=[SECRET] today, [SECRET] again", "password: [SECRET]", 'the pwd = "[SECRET]"',
                                        'passphrase = "[SECRET]"', *texts[4:]]


def test_urls(spark):
    labelled = spark.createDataFrame(urls.seed_urls(), "url string, unwanted int")
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow")]
    cases = [("http://a.example.com/en/1?x=/de/", "a.example.com", "/en/1", "example.com/en/", "block"), ("https://WWW.Example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
             ("x://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"), ("http://b.com", "b.com", "", None, "allow"), (None, "", "", None, "allow"),
             ("no url", "", "", None, "allow"), ("http://casino-poker.example.org/de/1", "casino-poker.example.org", "/de/1", None, "block"), ("http://city-library.example.org/#a", "city-library.example.org", "/", None, "allow")]
    pages = spark.createDataFrame([(i, c[0], "clash") for i, c in enumerate(cases)], "page_id long, url string, score string")
    found = urls.judge_urls(pages, urls.fit_urls(labelled), rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [c[1:] for c in cases]
