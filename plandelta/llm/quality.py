"""Reject documents whose words or tokens do not look like prose.

A public vocabulary cuts ordinary prose into tokens of a typical length, with few
characters spelled out in bytes and a rich mix of tokens. Shouting, markup
debris and loops fall outside the band of their language or script.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from copy import copy
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, functions as F

SYMBOLS = re.compile(r"[#*$%&|<>]")
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5  # words in three-word windows that occur again
KEPT_WORDS = 150_000  # words whose tokens a worker remembers


class Band(NamedTuple):
    """What is accepted: characters per token, most tokens spelled in bytes, bits of token entropy."""

    min_chars: float
    max_chars: float
    max_bytes: float
    min_entropy: float


#: By language code, else by script. The vocabulary was made mostly from English, so
#: other scripts need more tokens, and more of them bytes. The entropy is that of a text of
#: MIN_WORDS words; longer prose uses more of its vocabulary, see ENTROPY_GAIN.
BANDS = {
    "en": Band(1.5, 8.0, 0.10, 5.0),
    "de": Band(1.4, 8.0, 0.10, 5.0),
    "es": Band(1.4, 8.0, 0.10, 5.0),
    "fr": Band(1.4, 8.0, 0.10, 5.0),
    "latin": Band(1.2, 8.0, 0.25, 4.5),
    "other": Band(0.3, 8.0, 0.95, 3.0),
}

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "chars_per_token double, byte_share double, token_entropy double, script string")

ENTROPY_GAIN, MAX_DOUBLINGS = 0.35, 3  # bits more with each doubling of the length, for so many of them


class Fertility:
    """Counts the tokens of words with a sentencepiece vocabulary."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])
        self.words: dict[str, bytes] = {}  # token ids of each word, four bytes each

    def learn(self, words: set[str]) -> None:
        """Have the tokens of all these words at hand; merges never cross a space."""
        if len(self.words) > KEPT_WORDS:
            self.words = {}
        new = [*(words - self.words.keys())]
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            self.words.update((w, array("i", ids).tobytes()) for w, ids in zip(part, self.model.encode(part, num_threads=1)))

    def measure(self, words: list[str], n_chars: int) -> tuple[float, float, float]:
        ids = np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)
        if not len(ids):
            return 0.0, 0.0, 0.0
        counts = np.bincount(ids)
        spelled = counts[self.is_byte[:len(counts)]].sum() / len(ids)
        shares = counts[counts > 0] / len(ids)
        return n_chars / len(ids), float(spelled), float(-(shares * np.log2(shares)).sum())


@lru_cache(maxsize=2)
def _fertility(path: str) -> Fertility:
    return Fertility(path)


def words_of(text: str) -> list[str]:
    """Words between ASCII white space; other spaces belong to a word."""
    return text.split() if text.isascii() and not re.search(r"[\x1c-\x1f]", text) else [w.decode() for w in text.encode().split()]


def base_counts(text: str, words: list[str]) -> tuple[int, int, int, int, int]:
    lines = Counter(line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c"))
    windows = [*zip(words, words[1:], words[2:])]
    often = Counter(windows)
    repeated = 0
    if len(often) < len(windows):
        covered = 0  # words before this place are counted
        for i, window in enumerate(windows):
            if often[window] > 1:
                repeated += i + 3 - max(covered, i)
                covered = i + 3
    return len(words), sum(map(len, words)), len(SYMBOLS.findall(text)), sum(lines.values()) - len(lines), repeated


def measure(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with a column ``measures``: counts of words, symbols, repeated lines and
    words, and the tokeniser fertility. A null text counts as empty."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @F.pandas_udf(MEASURES)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fertility = copy(_fertility(path))
        fertility.words = {}  # gone when the task ends
        names = [column.split()[0] for column in MEASURES.split(", ")]
        for texts in batches:
            rows = []
            for start in range(0, len(texts), 200):
                part = [(t, words_of(t)) for t in texts.iloc[start:start + 200]]
                fertility.learn({w for _, words in part for w in words})
                for text, words in part:
                    counts = base_counts(text, words)
                    latin = 2 * len(text.encode("latin-1", "ignore")) >= len(text)
                    rows.append((*counts, *fertility.measure(words, counts[1]), "latin" if latin else "other"))
            yield pd.DataFrame(rows, columns=names)

    return docs.withColumn("measures", of(F.coalesce(F.col(text_col), F.lit(""))))


def judge(measured: DataFrame, lang_col: str | None = "lang", bands: dict[str, Band] = BANDS) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to a table that ``measure`` made.

    Too few words, or too many repeated ones, fail at once. Others are kept if all three
    figures lie in the band of the row's language, or of its script where the language is null or
    has no band.
    """
    m = F.col("measures")
    failed = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] > MAX_REPEATED_SHARE * m["n_words"])

    doublings = F.least(F.log2(F.greatest(m["n_words"], F.lit(MIN_WORDS)) / MIN_WORDS), F.lit(MAX_DOUBLINGS))

    def inside(band: Band):
        return (m["chars_per_token"].between(band.min_chars, band.max_chars) & (m["byte_share"] <= band.max_bytes)
                & (m["token_entropy"] >= band.min_entropy + ENTROPY_GAIN * doublings))

    lang = F.lower(F.col(lang_col)) if lang_col else F.lit(None).cast("string")
    key = F.when(lang.isin([*bands]), lang).otherwise(m["script"])
    within = F.lit(False)
    for name, band in bands.items():
        within = F.when(key == name, inside(band)).otherwise(within)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & within)


def quality_rules_job(spark, data_dir: str) -> DataFrame:
    """Counts, fertility and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    counts, fertility = (["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], ["chars_per_token", "byte_share", "token_entropy"])
    return judge(measure(docs)).select("doc_id", *[f"measures.{c}" for c in counts], "base_failed", "kept", *[f"measures.{c}" for c in fertility])
