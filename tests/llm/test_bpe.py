from __future__ import annotations

import json
import os
import random

import pytest
from tokenizers import Tokenizer as Library

from plandelta.llm.bpe import Tokenizer, decode, read_vocabulary, tokenise


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts() -> list[str]:
    """Made-up texts that mix scripts, digits, runs and a spelled-out special token."""
    r = random.Random(5)
    bits = ["the", " The", "ation", "ing", "don't", "'ll", "  ", "\n\n", "\t", "é", "Ω", "漢字", "🙂", "½", "²", "_", "aaaa", "....", "--", "1999",
            "՘", "꟱", "\U0003fc3c", "\x1c", " ", "​", "<|endoftext|>", "<|endof", "ż", "\x00", "zq", "İ"]
    texts = ["".join(r.choice(bits) for _ in range(r.randint(0, 60))) for _ in range(400)]
    texts += ["".join(r.choice("aeinorst") for _ in range(r.randint(1, 40))) for _ in range(2000)]
    texts += [c * n for c in "a -=é0\n" for n in (1, 2, 3, 5, 7, 16, 33, 100)]
    return texts + ["", "<|endoftext|>", "x" * 50_000, "lorem ipsum " * 5000]


def test_equals_the_library(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        spec = file.read()
    own, spelled = Tokenizer(spec), read_vocabulary(json.loads(spec))[2]
    library, texts = Library.from_file(vocabulary), odd_texts()
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    got = own.encode(texts)
    assert [g.tolist() for g in got] == want
    assert [decode(spelled, g) for g in got] == [library.decode(w, skip_special_tokens=False) for w in want]
    assert decode(spelled, got[-1][:1]) == library.decode(want[-1][:1])


def test_most_words_need_no_merging(vocabulary, monkeypatch):
    with open(vocabulary, encoding="utf-8") as file:
        own = Tokenizer(file.read())
    merged = []
    monkeypatch.setattr(own, "_merge", lambda word, old=own._merge: merged.append(word) or old(word))
    own.encode(["a plain sentence about lanterns and the people who repair them every winter"])
    assert len(merged) <= 2


def test_rows_of_a_table(spark, vocabulary):
    rows = [(1, "one two", "x"), (1, "one two", "x"), (None, None, None), (3, "", "y"), (4, "é" * 10_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = tokenise(docs, vocabulary=vocabulary).collect()
    library = Library.from_file(vocabulary)
    assert [(r.doc_id, r.ids, r.decoded) for r in got] == [(i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t, _ in rows]
    assert tokenise(docs.where("false"), vocabulary=vocabulary).count() == 0
