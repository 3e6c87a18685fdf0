"""Texts to fill in, against cuts at the matches of the token pattern."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from chargelake.llm.fill_in_middle import TokenCounter, chunk_ends, cut_position, fill_in_middle, restored
from chargelake.llm.text import code_points

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    n, digest = len(tokens), hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts(draw):
    shared = ["".join(draw.choices("ab c\n", k=draw.randint(1, 2000))) for _ in range(5)]
    odd = [None, "", " ", "\t\na", "a \n", "é 日本\xa0x\x1cy", "😀 " * 400, "a" * 3000, "has <S> inside", "ends <", "<P", "<S<P<M " * 9]
    return odd * 8 + ["".join(draw.choices(shared, k=3)) for _ in range(60)] + ["word " * 40_000]


def test_rearranged_texts_and_their_round_trip(spark):
    texts = made_up_texts(random.Random(3))
    rows = [(i, t, 0, "id", "form") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, id string, form string")
    made = fill_in_middle(docs)
    back = made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(back) == len(texts) and {r.form for r in back} == {"plain", "psm", "spm"}
    for r in back:
        assert tuple(r)[1:6] == expected(r.doc_id, texts[r.doc_id])
        assert r.back == (texts[r.doc_id] or "")


def test_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (None, None)], "doc_id string, text string")
    assert [r.n for r in fill_in_middle(docs).orderBy("n").collect()] == [0, 3, 3]
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("remembered", [2, 1000])
def test_every_cut_of_a_text(remembered):
    counter = TokenCounter(remembered)
    for text in (t for t in made_up_texts(random.Random(4))[:80] if t):
        tokens = TOKEN.findall(text)
        ((chunks, ends),) = counter.split([text])
        assert "".join(chunks) == text and ends[-1] + 1 == len(tokens)
        at = 0
        for i, token in enumerate(tokens[:-1]):
            assert cut_position(chunks, ends, i) == at
            at += len(token)


def test_equal_passages_give_equal_chunks():
    draw = random.Random(5)
    passage = "".join(draw.choices("abcdefgh ", k=5000))
    flat, starts = code_points(["x y z " + passage, passage])
    ends = chunk_ends(flat)
    first = {int(e) - 6 for e in ends if 22 < e <= starts[1]}
    assert len(first) > 5 and first == {int(e - starts[1]) for e in ends if e > starts[1] + 16}
