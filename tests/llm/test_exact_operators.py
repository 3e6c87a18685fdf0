"""Operators with one right answer, against brute-force versions on small made-up rows."""

import hashlib
import os
import random
import re
import struct
import zlib

import numpy as np
import pytest

from chargelake.llm.decontamination import banded_alignment, benchmark_leaks
from chargelake.llm.exact_dedup import exact_duplicates
from chargelake.llm.near_duplicates import band_shape, near_duplicates
from chargelake.llm.packing import fullest, pack_documents
from chargelake.llm import personal_data as personal_data_module
from chargelake.llm.personal_data import KINDS, Span, fit_field, found_spans, learn_entities, passes_luhn, pattern_spans, personal_data
from chargelake.llm.substring_dedup import unique_passages
from chargelake.llm.tokens import WordEncoder, plain_tokenizer, token_counts, word_encoder
from chargelake.llm.url_rules import Rule, judge_urls

TEXT = "doc_id long, text string"
#: Odd texts: null, empty, white space alone, other scripts, unusual spaces, special tokens.
ODD = [None, "", " \t\n", "é ß ΑΣ", "日本語 テキスト", "a\x1cb", "<|endoftext|>x", "😀 ́a", "x" * 3000]


def frame(spark, texts):
    """Documents 0, 1, ... with further columns named as the operators name theirs."""
    rows = [(i, t, "id", 7, "bucket") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"{TEXT}, id string, length int, digest string")


def test_equal_texts_keep_the_smallest_id(spark):
    texts = ["a b", "a  b", "a\n\tb", "a b ", "c", *ODD, "", "c"]
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for buckets in (1, 1 << 20):
        got = {r.doc_id: r for r in exact_duplicates(frame(spark, texts), carry=("length",), buckets=buckets).collect()}
        for i, text in enumerate(plain):
            same = [j for j, other in enumerate(plain) if other == text]
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].length) == (same[0], len(same), i == same[0], 7)


def test_repeated_rows_and_null_ids_are_flagged_alike(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "a")], TEXT)
    got = sorted(tuple(r) for r in exact_duplicates(rows).where("doc_id = 1").collect())
    assert got == [(1, 1, 3, True)] * 2
    assert exact_duplicates(rows).count() == 4


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("bucket_rows", [50_000, 3])
def test_passages_of_earlier_documents_are_removed(spark, bucket_rows):
    draw = random.Random(bucket_rows)
    passages = [[draw.choice(["ab", "cd", "ef g", "h", "é"]) for _ in range(draw.randint(3, 40))] for _ in range(8)]
    texts = [" ".join(w for p in draw.choices(passages, k=draw.randint(0, 4)) for w in [*p, str(draw.randint(0, 3))]) for _ in range(50)]
    texts += ODD
    first = {}
    for i, text in enumerate(texts):
        own = words(text)
        for j in range(len(own) - 6):
            first.setdefault(tuple(own[j : j + 7]), i)
    got = {r.doc_id: r for r in unique_passages(frame(spark, texts), window=7, group=3, bucket_rows=bucket_rows).collect()}
    for i, text in enumerate(texts):
        own = words(text)
        gone = {j + k for j in range(len(own) - 6) if first[tuple(own[j : j + 7])] < i for k in range(7)}
        kept = " ".join(w for j, w in enumerate(own) if j not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(own), len(gone), kept)


def similar_classes(texts, n=5, threshold=0.8):
    sets = []
    for text in texts:
        own = re.findall(r"\w+", (text or "").lower())
        sets.append({tuple(own[k : k + n]) for k in range(max(1, len(own) - n + 1))} if own else set())
    parent = list(range(len(texts)))
    links = [set() for _ in texts]

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= threshold * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
                if a != b:
                    links[i].add(frozenset(b))
                    links[j].add(frozenset(a))
    return [root(i) for i in range(len(texts))], [len(x) for x in links]


@pytest.mark.parametrize("meeting_rows", [4000, 3, 1])
def test_similar_texts_share_a_class(spark, meeting_rows):
    draw, vocabulary, texts = random.Random(5), [f"w{i}" for i in range(400)], ["...", None, "a", "A!", ""]
    for _ in range(8):
        base = [draw.choice(vocabulary) for _ in range(draw.randint(3, 90))]
        for _ in range(draw.randint(1, 14)):
            own = list(base)
            for _ in range(draw.randint(0, 4)):
                own[draw.randrange(len(own))] = draw.choice(vocabulary)
            texts.append(" ".join(own))
    classes, links = similar_classes(texts)
    got = {r.doc_id: r for r in near_duplicates(frame(spark, texts), meeting_rows=meeting_rows).collect()}
    assert [got[i].class_id for i in range(len(texts))] == classes
    assert [got[i].n_links for i in range(len(texts))] == links


def test_band_shape_reaches_the_recall():
    bands, rows = band_shape(0.8, 0.999, 128)
    assert bands * rows <= 128
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_leaks_are_found_with_few_edits_and_nothing_else(spark):
    draw = random.Random(2)
    items = [" ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(25)) for _ in range(6)]
    edited = f"{items[1][:40].upper()}zz{items[1][40:]}".replace(" ", "  ", 3)
    texts = [f"Before. {items[0]} After.", f"x {edited} y", items[2][:60], items[3][::-1], *ODD]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "not there")], "item_id int, text string")
    for block_chars in (20_000_000, 300):
        got = {(r.doc_id, r.item_id): r for r in benchmark_leaks(frame(spark, texts), benchmark, block_chars=block_chars).collect()}
        assert set(got) == {(0, 0), (1, 1)}
        assert texts[0][got[0, 0].start : got[0, 0].end] == items[0]
        assert (got[0, 0].edits, got[1, 1].edits) == (0, 2)


def test_items_of_any_length_are_found_like_by_brute_force(spark):
    draw = random.Random(11)

    def words(n):
        return [draw.choice(["ab", "a", "cab", "b", "é1"]) for _ in range(n)]

    items = {i: " ".join(words(draw.choice([1, 2, 3, 5, 9, 60]))) for i in range(40)}
    items |= {50: "What is the capital of France?", 51: "法国的首都是哪里？", 52: "?!", 53: "東京"}
    texts = [" ".join(words(draw.randint(0, 30))) for _ in range(40)]
    texts += [f"x, {items[i]}; y" for i in (50, 51)] + ["我问：法国的首都是哪里呢", "what is the capital of frances", "東京都", *ODD, "ab", "a"]
    texts += [f"{' '.join(words(5))} {item} b" for item in items.values() if len(item) > 60]

    def plain(text):
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    def holds(text, item):
        """Word for word; in Chinese and Japanese any place is a bound."""
        loose = re.search("[\u2e80-\u9fff]", item)
        return bool(plain(item)) and (plain(item) in plain(text) if loose else f" {plain(item)} " in f" {plain(text)} ")

    benchmark = spark.createDataFrame(list(items.items()), "item_id int, text string")
    found = [r for r in benchmark_leaks(frame(spark, texts), benchmark, edit_rate=0.0, block_chars=500).collect()]
    expected = {(d, i) for d, text in enumerate(texts) for i, item in items.items() if holds(text, item)}
    # Longer items need not stand between the bounds of words.
    assert {(r.doc_id, r.item_id) for r in found if r.item_chars < 40} == {(d, i) for d, i in expected if len(plain(items[i])) < 40}
    assert {(r.doc_id, r.item_id) for r in found} >= expected and len(found) == len({(r.doc_id, r.item_id) for r in found})
    for r in found:
        assert plain(texts[r.doc_id][r.start : r.end]) == plain(items[r.item_id]) and r.item_chars == len(plain(items[r.item_id]))


def test_banded_alignment_counts_edits():
    draw = np.random.default_rng(4)
    for _ in range(50):
        item = draw.integers(1, 5, 30)
        text = np.concatenate((draw.integers(5, 9, 10), np.delete(item, [7, 20]), draw.integers(5, 9, 10)))
        edits, start, end = banded_alignment(item, text, 4, 12)
        assert edits <= 2
        assert abs(start - 10) <= 2 and abs(end - 38) <= 2


def test_token_counts_are_those_of_the_library(spark, scratch_dir):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, texts = SentencePieceProcessor(model_file=path), [*ODD, "Hello  world", "Hello  world", "<s> x"]
    for some in (texts[:6], texts, texts):  # the cache starts empty, then lacks some, then none
        got = {r.doc_id: r for r in token_counts(frame(spark, some), path, f"{scratch_dir}/counts").collect()}
        assert [(got[i].n_tokens, got[i].n_bytes) for i in range(len(some))] == [
            (len(model.encode(t or "")), len((t or "").encode())) for t in some
        ]
    stored = spark.read.parquet(f"{scratch_dir}/counts")
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for t in texts})


def test_packing_is_gapless_whole_and_full(spark):
    path, capacity = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 64
    draw = random.Random(8)
    texts = [" ".join(draw.choices(["the", "cat's", "Ünder", "42", "<|endoftext|>"], k=draw.randint(0, 90))) for _ in range(60)] + ODD
    tokenizer = plain_tokenizer(path)
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    rows = pack_documents(frame(spark, texts), path, capacity, shards=3).collect()
    for i, own in enumerate(ids):
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        cut = [own[a : a + capacity] for a in range(0, len(own), capacity)]
        assert pieces == [(k, k * capacity, len(c), zlib.crc32(struct.pack(f"<{len(c)}I", *c))) for k, c in enumerate(cut)]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= capacity
    assert len(filled) <= -(-sum(map(len, ids)) // capacity) + 1


def test_fullest_combination():
    assert sum(fullest({5: 2, 4: 1, 3: 9}, [5, 4, 3], 13)) == 13
    assert fullest({7: 3}, [7], 20) == [7, 7]
    assert fullest({7: 3}, [7], 6) == []


def test_word_encoder_equals_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(9)
    # Every code point up to the first Greek letters, then a mix of scripts and signs.
    signs = [chr(c) for c in range(0x380)] + ["'S", "'ll", "Ω", "Σ", "ﬁ", "\u0301", "中", "😀", "\u2019", "\u2003", "<|endoftext|>", "<|", "½"]
    texts = [t or "" for t in ODD] + [f"ab{c}Cd1 {c}{c} x{c}" for c in signs]
    texts += ["".join(draw.choices([*"aeE .,'12\né", *signs], k=draw.randint(1, 60))) for _ in range(3000)]
    whole = [np.array(e.ids, dtype="<u4").tobytes() for e in plain_tokenizer(path).encode_batch(texts, add_special_tokens=False)]
    for encoder in (word_encoder(path), WordEncoder(path, size=3)):
        assert encoder.encode(texts) == whole


PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def plain_spans(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = (
                True,
                all(int(p) < 256 for p in m[0].split(".")) if kind == 1 else True,
                14 <= len(digits) <= 19 and passes_luhn(digits),
                10 <= len(digits) <= 15,
            )
            if fits[kind]:
                out.append(Span(m.start(), kind, m.end()))
    return sorted(out)


def test_patterns_find_what_the_plain_expressions_find():
    draw = random.Random(3)
    for _ in range(20_000):
        text = "".join(draw.choices("a@.b-_1 2+9(", k=draw.randint(1, 40)))
        assert pattern_spans(text) == plain_spans(text)
    assert passes_luhn("4539578763621486") and not passes_luhn("4539578763621487")
    assert pattern_spans("9" * 200_000) == [] == pattern_spans("a" * 200_000 + "@")


def test_field_labels_a_repeated_token_alike():
    # Card and phone numbers here are made up for the test.
    draw = random.Random(1)
    known = [f"pay with card {draw.choice(['4539578763621486', '4111111111111111'])} now, item {draw.randint(1, 99)}" for _ in range(200)]
    field = fit_field(known)
    base, spans = found_spans(["pay with card 4539578763621486 now and with card 4539578763621487 now"], field, 0.9)[0]
    assert len(base) == 1
    assert set(base) < set(spans) and spans[-1].kind == KINDS.index("card")


def test_personal_data_of_odd_rows(spark):
    texts = [*ODD, "mail a.b@c.example or +1 (555) 010-9999"]
    got = {r.doc_id: r for r in personal_data(frame(spark, texts), fit_field([])).collect()}
    assert got[0].spans == "" and got[0].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[len(ODD)].spans == "email:5:18,phone:22:39"


def test_url_rules(spark):
    rules = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/es/a", "allow"), Rule("a.example.org", "/q", "block")]
    cases = {
        "http://x.EXAMPLE.org/es/b?c": ("x.example.org", "/es/b", "example.org/es/", "block"),
        "http://example.org/es/ab": ("example.org", "/es/ab", "example.org/es/a", "allow"),
        "http://a.example.org/es/#": ("a.example.org", "/es/", "example.org/es/", "block"),
        "http://notexample.org": ("notexample.org", "", None, "block"),
        "http://b.org/?://c": ("b.org", "/", "org/", "allow"),
        "example.org/es/": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules, otherwise="block").collect()}
    assert got == dict(enumerate(cases.values()))


def test_empty_tables(spark):
    none, path = frame(spark, []), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert exact_duplicates(none).count() == near_duplicates(none).count() == unique_passages(none).count() == 0
    assert pack_documents(none, path).count() == 0
    assert benchmark_leaks(none, none, item_col="doc_id").count() == 0


def test_entity_sample_holds_different_texts(spark, monkeypatch):
    drawn = []
    monkeypatch.setattr(personal_data_module, "fit_field", drawn.extend)
    texts = ["copy 1"] * 300 + [f"call {i}" for i in range(400)] + ["no digit", None, ""]
    learn_entities(frame(spark, texts), max_rows=50)
    assert len(set(drawn)) == len(drawn) == 50
    drawn.clear()
    learn_entities(frame(spark, texts), max_rows=500)
    assert sorted(drawn) == sorted({t for t in texts if t and t != "no digit"})
