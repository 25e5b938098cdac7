from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from plandelta.llm import repeats
from plandelta.llm.suffixes import common_prefixes, order_suffixes


@pytest.mark.parametrize("seed", range(8))
def test_suffix_order_and_common_prefixes(seed):
    r = random.Random(seed)
    text = bytes(r.choice(b"ab" if seed % 2 else b"abcz") for _ in range(300)) + b"a" * 40 + b"ba" * 30
    buf, wanted = np.frombuffer(text, np.uint8), np.array([r.random() < 0.6 for _ in text])
    got = order_suffixes(buf, wanted, len(text)).tolist()
    assert got == sorted(np.flatnonzero(wanted).tolist(), key=lambda i: text[i:])
    shared = [next((k for k in range(20) if text[a + k:a + k + 1] != text[b + k:b + k + 1] or a + k >= len(text) or b + k >= len(text)), 20)
              for a, b in zip(got, got[1:])]
    assert common_prefixes(buf, np.array(got), 20).tolist() == shared


def brute(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("variants", [8192, 3])
def test_matches_brute_force(spark, monkeypatch, variants):
    """Copies, edited copies, a shared passage, loops, and texts just short of a window."""
    monkeypatch.setattr(repeats, "VARIANTS", variants)
    r = random.Random(1)
    words = ["the", "of", "é", "answer", "b", "lantern", "and", "\n", "quay", "x" * 9]
    prose = lambda n: " ".join(r.choice(words) + str(r.randrange(30)) for _ in range(n))
    passage, base = prose(60), prose(300)
    texts = [prose(r.randint(1, 200)) for _ in range(20)] + [base, base, "ab" * 500, "z" * 205, "z" * 200, "z" * 199, None, "", "The " * 2000]
    texts += [prose(20) + passage + prose(30) for _ in range(12)]
    for _ in range(12):
        at = r.randrange(len(base))
        texts.append(base[:at] + prose(1) + base[at + 5:])
    rows = [(i if i % 9 else None, t, "kept", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, gram int")
    got = [tuple(x) for x in repeats.remove_repeats(docs).collect()]
    want = [(row[0], *w) for row, w in zip(rows, brute(texts, 200))]
    assert sorted(((a or -1), b, c, d, bytes(e)) for a, b, c, d, e in got) == sorted(((a or -1), b, c, d, e) for a, b, c, d, e in want)
    assert repeats.remove_repeats(docs.where("false")).count() == 0
