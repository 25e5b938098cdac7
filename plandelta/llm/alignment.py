"""Align the tokens of two tokenizers over the same texts.

Both cut a text into pieces of known byte length. Where a piece of one and a piece of the other end at the same
byte, the text can be cut for both; between two such places lies a group of tokens that stand for the same bytes.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterable
from copy import copy
from functools import lru_cache
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from plandelta.llm.blocks import cut_into_blocks, with_terms
from plandelta.llm.bpe import read_vocabulary
from plandelta.session import materialise

KEPT_WORDS, KEPT_CHARS = 150_000, 40  # words whose alignment a worker remembers
WORD = re.compile(r"\s*\S+|\s+", re.ASCII)
BEFORE_SPACE = re.compile(r"(?<=[\w!-~])(?= )")
OTHER_SPACES = re.compile(r"[\r\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u2064\u3000\ufeff]")
ONCE = np.ones(100, np.int64).tobytes()
Groups = list[tuple[list[int], list[int]]]


def align(a: list[int], a_sizes: Iterable[int], b: list[int], b_sizes: Iterable[int]) -> Groups:
    """Groups of ids that cover the same bytes, each as short as the two divisions allow.

    The sizes are the bytes of each token, above zero; both sum up to the same length.
    """
    a_at = dict(zip(accumulate(a_sizes), count(1)))
    b_at = dict(zip(accumulate(b_sizes), count(1)))
    groups, i, j = [], 0, 0
    for end in sorted(a_at.keys() & b_at.keys()):
        x, y = a_at[end], b_at[end]
        groups.append((a[i:x], b[j:y]))
        i, j = x, y
    return groups


def links(groups: Groups) -> dict[int, int]:
    """How often each pair of ids shares a group: all occurrences of one with all of the other."""
    found: dict[int, int] = {}
    for a, b in groups:
        if len(a) == len(b) == 1:
            pair = a[0] << 32 | b[0]
            found[pair] = found.get(pair, 0) + 1
        else:
            others = Counter(b) if len(b) > 8 else None
            for x, n in Counter(a).items() if len(a) > 8 else ((x, 1) for x in a):
                for y, m in others.items() if others else ((y, 1) for y in b):
                    found[x << 32 | y] = found.get(x << 32 | y, 0) + n * m
    return found


def show(groups: Groups) -> str:
    return ";".join([f"{a[0]}|{b[0]}" if len(a) == len(b) == 1 else f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups])


class Aligner:
    """A byte-level vocabulary (JSON text) beside a piece vocabulary (the bytes of its model)."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a, self.b = Tokenizer.from_str(byte_level), sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a.no_padding()
        self.a.no_truncation()
        self.a_bytes = read_vocabulary(json.loads(byte_level))[2]
        size, name = self.b.get_piece_size(), self.b.id_to_piece
        self.b_bytes = [bytes([int(name(i)[3:5], 16)]) if self.b.is_byte(i) else name(i).replace("▁", " ").encode() for i in range(size)]
        self.a_sizes, self.b_sizes = [*map(len, self.a_bytes)], [*map(len, self.b_bytes)]
        # texts can be cut before white space if no piece reaches across; carriage returns may be part of a piece
        self.cuts = not any(re.search(r"[^▁]▁|.[ \t\n\f\v]|[ \t\n\f\v].", name(i), re.DOTALL) for i in range(size))
        self.lead = len(self.b.encode("\n"))
        self.known: dict[str, tuple | None] = {}

    def words(self, text: str) -> list[str]:
        if not self.cuts:
            return [text]
        return BEFORE_SPACE.split(text) if OTHER_SPACES.search(text) else WORD.findall(text)

    def _align_words(self, words: list[str]) -> list[tuple | None]:
        """Per word: tokens of each side, groups, links, groups as text, and pairs with their times. None if a side spells it otherwise."""
        out, a_bytes, b_bytes, a_sizes, b_sizes = [], self.a_bytes, self.b_bytes, self.a_sizes, self.b_sizes
        coded = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        # a line end in front keeps the library from adding a space of its own to the word
        pieces = self.b.encode(["\n" + w for w in words], num_threads=1) if self.cuts else self.b.encode([w[1:] for w in words], num_threads=1)
        for word, a, b in zip(words, coded, pieces):
            b = b[self.lead:] if self.cuts else b
            raw = word.encode("utf-8", "surrogatepass")
            if b"".join([a_bytes[i] for i in a]) != raw or b"".join([b_bytes[i] for i in b]) != raw:
                out.append(None)
                continue
            groups = align(a, [a_sizes[i] for i in a], b, [b_sizes[i] for i in b])
            pairs = links(groups)
            n_links = sum(pairs.values())
            times = ONCE[:8 * n_links] if n_links == len(pairs) <= 100 else array("q", pairs.values()).tobytes()
            out.append((len(a), len(b), len(groups), n_links, show(groups), array("q", pairs).tobytes(), times))
        return out

    def align_texts(self, texts: list[str | None]) -> list[tuple[dict, np.ndarray, np.ndarray]]:
        """Figures of each text, its distinct pairs (first id times 2^32 plus second id) and their times."""
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        split = [self.words(" " + t) if t else [] for t in texts]
        new = [*{w for words in split for w in words if w not in self.known}]
        fresh = dict(zip(new, self._align_words(new))) if new else {}
        self.known.update((w, found) for w, found in fresh.items() if len(w) <= KEPT_CHARS)
        look_up = self.known if all(len(w) <= KEPT_CHARS for w in new) else self.known | {w: fresh[w] for w in new if len(w) > KEPT_CHARS}
        out = []
        for words in split:
            parts = [look_up[w] for w in words]
            if not parts or None in parts:
                out.append(({"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": ""}, np.zeros(0, np.int64), np.zeros(0, np.int64)))
                continue
            n_a, n_b, n_groups, n_links, shown, pairs, times = zip(*parts)
            pairs, at = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, at, np.frombuffer(b"".join(times), np.int64))
            out.append(({"n_a": sum(n_a), "n_b": sum(n_b), "n_groups": sum(n_groups), "n_links": sum(n_links),
                         "groups_sha256": hashlib.sha256(";".join(shown).encode()).hexdigest()}, pairs, total))
        return out


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def align_tokenizers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", byte_level: str | None = None,
                     pieces: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual each link is in the corpus.

    Per row: the id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links to the partner that most
    documents link to the same first id, ties included), ``count_sum`` (over links, the documents that hold the
    pair linked) and ``groups_sha256``. Null and empty texts, and texts that a vocabulary spells otherwise
    than written, have no tokens. Repeated rows count each; other columns are ignored.
    """
    folder, spark = os.environ.get("TOKENIZER_DIR", ""), docs.sparkSession
    with open(byte_level or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        a = file.read()
    with open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        vocabularies = spark.sparkContext.broadcast((a, file.read()))

    def read():
        aligner = copy(_aligner(*vocabularies.value))
        aligner.known = {}  # gone when the block ends

        def rows(batch: pa.RecordBatch):
            found = aligner.align_texts(batch.column("text").to_pylist())
            return [({"id": i} | figures, pairs, times) for i, (figures, pairs, times) in zip(batch.column("id").to_pylist(), found)]
        return rows

    def holders(terms, owners, places, rows):
        return {"holders": np.bincount(places, minlength=len(terms)).astype(np.int64)}

    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = known.schema["id"].dataType.simpleString()
    figures = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    blocks = materialise(cut_into_blocks(known, f"id {id_type}, {figures}, times array<long>, holders long", read, holders), "token-links")
    terms = blocks.where("term is not null").select("block", "place", "term", "holders")
    counts = terms.groupBy("term").agg(F.sum("holders").alias("n"))
    # at most one row for each id of the first vocabulary
    best = counts.groupBy(F.shiftright("term", 32).alias("a")).agg(F.max("n").alias("most"))
    counts = counts.join(F.broadcast(best), F.shiftright("term", 32) == F.col("a")).select("term", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))

    def sum_up(values, table, owners, places):
        times = np.asarray(table.column("times").combine_chunks().flatten())
        out = {}
        for name, made in (("best", "n_best"), ("n", "count_sum")):
            out[made] = np.zeros(len(table), np.int64)
            np.add.at(out[made], owners, values[name][places] * times)
        return out

    result = with_terms(blocks, terms.join(counts, "term"), ["n", "best"], f"id {id_type}, {figures}, n_best long, count_sum long", sum_up)
    return result.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def align_tokenizers_job(spark, data_dir: str) -> DataFrame:
    """Alignment of all documents, one row each."""
    return align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"))
