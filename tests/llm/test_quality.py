from __future__ import annotations

import random
import re

from plandelta.llm.quality import base_counts, judge, measure, words_of


def test_words_and_counts():
    texts = ["a b\x0bc\x1cd e f\x85g", "one two three one two three", "x\nx\n \n\nx\ny # $a|b", "", "é " * 5, "a b c d a b c x"]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert words_of(text) == words
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert base_counts(text, words) == want


def prose(n: int) -> str:
    """Made-up sentences from a small English word list."""
    r = random.Random(n)
    words = """winter harbour lantern keeper walked along the narrow stone path while gulls circled above grey water and he
    counted boats that had not yet returned before evening bells rang across town his daughter carried bread cheese under her coat
    they spoke about weather prices nets songs old friends letters from far cities""".split()
    return " ".join(r.sample(words, len(words)) + [r.choice(words) for _ in range(n)]).capitalize() + "."


def test_verdicts(spark):
    good = prose(40)
    rows = [(1, good, "en"), (2, good, None), (3, good, "xx"), (4, "Too short.", "en"), (5, None, "en"), (6, "", None), (7, "word " * 80, "en"),
            (8, " ".join(str(i % 10) * 3 + "}{" for i in range(60)), "en"), (None, good, "en"), (1, good, "en"), (9, prose(60), "en")]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, lang string, measures string")
    got = judge(measure(docs)).collect()
    assert [r.kept for r in got] == [True, True, True, False, False, False, False, False, True, True, True]
    assert [r.base_failed for r in got[:7]] == [False, False, False, True, True, True, True]
    assert judge(measure(docs.where("false"))).count() == 0
