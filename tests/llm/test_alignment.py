from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from plandelta.llm import blocks
from plandelta.llm.alignment import align, align_tokenizers


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Every figure by its definition, over whole texts and single pairs."""
    folder = os.environ["TOKENIZER_DIR"]
    a_lib = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_lib.encode_special_tokens = True
    b_lib = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    from plandelta.llm.bpe import byte_letters

    letters, docs = byte_letters(), []
    for text in texts:
        a = a_lib.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_lib.encode(text) if text else []
        a_raw = [bytes(letters[c] for c in a_lib.id_to_token(i)) for i in a]
        b_raw = [bytes([int(b_lib.id_to_piece(i)[3:5], 16)]) if b_lib.is_byte(i) else b_lib.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_raw) == b"".join(b_raw) == (" " + text).encode():
            docs.append([])
            continue
        groups, x, y, at_a, at_b = [], [], [], 0, 0
        while a or b:
            if at_a <= at_b:
                x, at_a, a, a_raw = [*x, a[0]], at_a + len(a_raw[0]), a[1:], a_raw[1:]
            else:
                y, at_b, b, b_raw = [*y, b[0]], at_b + len(b_raw[0]), b[1:], b_raw[1:]
            if at_a == at_b:
                groups.append((x, y))
                x, y = [], []
        docs.append(groups)
    pairs = [[(i, j) for x, y in groups for i in x for j in y] for groups in docs]
    counts = Counter(p for found in pairs for p in set(found))
    most = defaultdict(int)
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    shown = [";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g) for g in docs]
    return [(sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(p), sum(counts[q] == most[q[0]] for q in p), sum(counts[q] for q in p),
             hashlib.sha256(s.encode()).hexdigest() if g else "") for g, p, s in zip(docs, pairs, shown)]


# made-up texts with odd spaces, scripts, special tokens and runs
TEXTS = ["one two  three", "one two", "one two", None, "", " ", "  lead", "trail  ", "a\n\n b\t c\r\n", "naïve 漢字 🙂🙂 ½", "a ▁ b", "<|endoftext|> <s> </s> <unk>",
         "　wide  spaces   x", "ab" * 300, "=" * 5000 + "-", "don't we'll 12345 0x1F", "\x00 nul", "one Two three don't", "\x1c x\x85 y"]


def test_groups_are_cut_at_common_ends():
    assert align([1, 2, 3], [2, 3, 1], [7, 8, 9], [2, 1, 3]) == [([1], [7]), ([2, 3], [8, 9])]
    assert align([], [], [], []) == []


@pytest.mark.parametrize("block_chars", [1, blocks.BLOCK_CHARS])
def test_equals_plain_alignment(spark, monkeypatch, block_chars):
    monkeypatch.setattr(blocks, "BLOCK_CHARS", block_chars)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, term string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(docs).collect()}
    assert [got[i] for i in range(len(TEXTS))] == plain_alignment(TEXTS)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (5, None)], "doc_id long, text string")
    got = align_tokenizers(docs).collect()
    assert sorted(r.count_sum for r in got) == [0, 4, 4] and align_tokenizers(docs.where("false")).count() == 0
