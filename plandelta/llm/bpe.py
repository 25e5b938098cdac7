"""Byte-level BPE encoding and decoding of whole texts.

Each word is first cut greedily into its longest tokens. That guess is the BPE
encoding exactly if no merge fires across any border of two neighbouring tokens,
which is checked for all pairs of a batch at once. Pairs that fail are remembered, and later guesses
avoid them. Only words that fail twice are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Iterator
from copy import copy
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from tokenizers.pre_tokenizers import ByteLevel

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEVER = np.iinfo(np.int64).max
KEPT_WORDS = 200_000  # encoded words a worker remembers, each of at most KEPT_CHARS
KEPT_CHARS = 48
KEPT_MISFITS = 500_000  # pairs of tokens known not to stand side by side


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}


def read_vocabulary(parts: dict) -> tuple[dict[bytes, int], dict[str, int], list[bytes]]:
    """Ids of the tokens and of the special tokens of a vocabulary file, and the bytes of each id."""
    letters = byte_letters()
    ids = {bytes(letters[c] for c in token): i for token, i in parts["model"]["vocab"].items()}
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    spelled = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in chain(ids.items(), ((t.encode(), i) for t, i in special.items())):
        spelled[i] = token
    return ids, special, spelled


def decode(spelled: list[bytes], ids: np.ndarray) -> str:
    return b"".join(map(spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")


class Tokenizer:
    """Tables of one byte-level vocabulary (the JSON text of its file)."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        model, letters = parts["model"], byte_letters()
        if model["type"] != "BPE" or (parts["pre_tokenizer"] or {}).get("type") != "ByteLevel" or parts["normalizer"]:
            raise ValueError("not a plain byte-level BPE vocabulary")
        ids, special, spelled = read_vocabulary(parts)
        size = len(spelled)
        self.ids, self.special, self.spelled = ids, special, spelled
        self.markers = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.letter_ids = [ids[bytes([b])] for b in range(256)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.born = np.full(size, -1, np.int64)  # rank of the merge that makes a token
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        for rank, (a, b) in enumerate([bytes(letters[c] for c in x), bytes(letters[c] for c in y)] for x, y in pairs):
            made = ids[a + b]
            self.merges[ids[a], ids[b]] = (rank, made)
            if self.born[made] < 0:
                self.born[made], self.left[made], self.right[made] = rank, ids[a], ids[b]
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], np.array([r for r, _ in self.merges.values()], np.int64)[order]
        self.size = size
        made = np.flatnonzero(self.born >= 0)
        sound = np.ones(size, bool)
        sound[made] = self._border_holds(self.left[made], self.right[made], self.born[made])
        for t in made[np.argsort(self.born[made])]:
            sound[t] &= sound[self.left[t]] and sound[self.right[t]]
        self.longest = {t: i for t, i in ids.items() if sound[i]}  # tokens that encode to themselves
        self.reach: dict[bytes, int] = {}
        for token in self.longest:
            self.reach[token[:2]] = max(self.reach.get(token[:2], 0), len(token))
        self.misfits: set[int] = set()
        self.words: dict[str, bytes] = {}  # token ids of each word, four bytes each
        self.known_chars: dict[str, bool] = {}
        self.library_split = ByteLevel(add_prefix_space=False)

    def _border_holds(self, a: np.ndarray, b: np.ndarray, end: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether no merge before rank ``end`` fires across the border of a and b.

        The parts of a that touch the border exist from their own merge to that of the
        next larger part, likewise those of b; a merge of two parts fires if both exist at
        its rank. Of equal merges the leftmost goes first.
        """
        holds = np.ones(len(a), bool)
        end = np.broadcast_to(end, len(a))
        x, x_gone, at = a.copy(), end, np.arange(len(a))
        while len(at):
            y, y_gone, row = b[at].copy(), end[at], np.arange(len(at))
            while len(row):
                key = x[row] * self.size + y
                found = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
                rank = np.where(self.pair_keys[found] == key, self.pair_ranks[found], NEVER)
                fires = (rank < x_gone[row]) & (rank <= y_gone) & (rank < end[at[row]])
                holds[at[row[fires]]] = False
                y_gone, y = self.born[y], self.left[y]
                more = y >= 0
                y, y_gone, row = y[more], y_gone[more], row[more]
            x_gone, x = self.born[x], self.right[x]
            more = (x >= 0) & holds[at]
            x, x_gone, at = x[more], x_gone[more], at[more]
        return holds

    def _guess(self, word: bytes, tries: int = 12) -> list[int] | None:
        """Longest tokens from the left that are not known to misfit the one before.

        Where none fits, the token before gets shorter; after ``tries`` such steps the word has no guess.
        """
        longest, reach, misfits, size, n = self.longest, self.reach, self.misfits, self.size, len(word)
        out, starts, at, before = [], [], 0, -size
        stop = min(n, reach.get(word[:2], 1))
        while at < n:
            token = None
            while stop > at:
                token = longest.get(word[at:stop])
                if token is not None and before * size + token not in misfits:
                    break
                token, stop = None, stop - 1
            if token is not None:
                out.append(token)
                starts.append((at, stop))
                at, before = stop, token
                stop = min(n, at + reach.get(word[at:at + 2], 1))
            elif out and tries:
                tries -= 1
                out.pop()
                at, stop = starts.pop()
                before, stop = out[-1] if out else -size, stop - 1
            else:
                return None
        return out

    def _merge(self, word: bytes) -> list[int]:
        """Apply merges one by one, lowest rank first, then leftmost."""
        ids = [self.letter_ids[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(*self.merges[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        queue = [(rank, i, made, a, b) for rank, made, i, a, b in queue]
        heapq.heapify(queue)
        while queue:
            _, i, made, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for p, q in ((before[i], i), (i, after[i])):
                if p >= 0 and q < len(ids) and (ids[p], ids[q]) in self.merges:
                    rank, new = self.merges[ids[p], ids[q]]
                    heapq.heappush(queue, (rank, p, new, ids[p], ids[q]))
        return [i for i in ids if i >= 0]

    def _verify(self, guesses: list[list[int]]) -> np.ndarray:
        """Numbers of the guesses with a border that does not hold; such pairs of tokens become known misfits."""
        flat = np.array([*chain.from_iterable(guesses)], np.int64)
        owner = np.repeat(np.arange(len(guesses)), [len(g) for g in guesses])
        inside = owner[1:] == owner[:-1]
        pairs, which = np.unique(flat[:-1][inside] * self.size + flat[1:][inside], return_inverse=True)
        fails = ~self._border_holds(pairs // self.size, pairs % self.size)
        if len(self.misfits) < KEPT_MISFITS:
            self.misfits.update(pairs[fails].tolist())
        return np.unique(owner[1:][inside][fails[which]])

    def encode_words(self, words: list[str]) -> list[list[int]]:
        raw = [w.encode() for w in words]
        out: list[list[int]] = [[]] * len(words)
        open_ = range(len(words))
        for _ in range(2):
            guesses = [self._guess(raw[i]) for i in open_]
            failed = {*self._verify([g or [] for g in guesses]).tolist()}
            rest = []
            for k, (i, guess) in enumerate(zip(open_, guesses)):
                if k in failed or guess is None:
                    rest.append(i)
                else:
                    out[i] = guess
            open_ = rest
        for i in open_:
            out[i] = self._merge(raw[i])
        return out

    def split(self, text: str) -> list[str]:
        """Words and special tokens of a text.

        The library that defines the encoding may know another Unicode version
        than the pattern's; texts with characters the two class differently are split by the library.
        """
        if not text.isascii():
            for c in set(text) - self.known_chars.keys():
                probe = f"a{c}1{c} {c}!{c}"
                self.known_chars[c] = self._by_library(probe) == WORDS.findall(probe)
            if not all(map(self.known_chars.__getitem__, set(text))):
                return self._by_library(text)
        return WORDS.findall(text)

    def _by_library(self, text: str) -> list[str]:
        return [text[a:b] for _, (a, b) in self.library_split.pre_tokenize_str(text)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.words) > KEPT_WORDS:
            self.words = {}
        self.words.update((t, array("i", [i]).tobytes()) for t, i in self.special.items())
        split = []
        for text in texts:
            parts = self.markers.split(text) if self.markers and any(t in text for t in self.special) else [text]
            split.append([w for p in parts if p for w in ([p] if p in self.special else self.split(p))])
        new = [*{w for words in split for w in words if w not in self.words}]
        fresh = {w: array("i", ids).tobytes() for w, ids in zip(new, self.encode_words(new))} if new else {}
        self.words.update((w, ids) for w, ids in fresh.items() if len(w) <= KEPT_CHARS)
        of = self.words.__getitem__ if all(len(w) <= KEPT_CHARS for w in new) else lambda w: self.words.get(w) or fresh[w]
        return [np.frombuffer(b"".join(map(of, words)), np.int32) for words in split]


@lru_cache(maxsize=1)
def _tokenizer(spec: str) -> Tokenizer:
    return Tokenizer(spec)


def _for_one_task(spec: str) -> Tokenizer:
    """The tables of a worker, with words of its own that are gone when the task ends."""
    own = copy(_tokenizer(spec))
    own.words = {}
    return own


@lru_cache(maxsize=1)
def _spelled(spec: str) -> list[bytes]:
    """The bytes of each id, all that decoding needs."""
    return read_vocabulary(json.loads(spec))[2]


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int64).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(parts) if parts else np.zeros(0, np.int32))


class Codec:
    """Column functions over one vocabulary file, read once and sent to the executors."""

    def __init__(self, spark: SparkSession, vocabulary: str | None = None):
        path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        with open(path, encoding="utf-8") as file:
            self.spec = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids of a text; of a null or empty one an empty list."""
        spec = self.spec

        @F.arrow_udf("array<int>")
        def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _for_one_task(spec.value)
            for texts in batches:
                yield _lists([ids for start in range(0, len(texts), 500) for ids in tokenizer.encode(texts[start:start + 500].to_pylist())])

        return ids_of(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """Text of a list of token ids; bytes that are no UTF-8 become replacement characters."""
        spec = self.spec

        @F.arrow_udf("string")
        def text_of(lists: pa.Array) -> pa.Array:
            spelled = _spelled(spec.value)
            values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            return pa.array([decode(spelled, values[a:b]) for a, b in zip(ends, ends[1:])], pa.string())

        return text_of(F.coalesce(ids, F.array().cast("array<int>")))

    def round_trip(self, text: Column) -> Column:
        """Token ids of a text and what they decode to, as ``ids`` and ``decoded``, in one pass through Python."""
        spec = self.spec

        @F.arrow_udf("ids array<int>, decoded string")
        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer, spelled = _for_one_task(spec.value), _tokenizer(spec.value).spelled
            for texts in batches:
                parts = [ids for start in range(0, len(texts), 500) for ids in tokenizer.encode(texts[start:start + 500].to_pylist())]
                yield pa.StructArray.from_arrays([_lists(parts), pa.array([decode(spelled, ids) for ids in parts], pa.string())], ["ids", "decoded"])

        return both(F.coalesce(text, F.lit("")))


def tokenise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``ids`` and ``decoded`` text of every row, beside its id.

    Equal to the tokenizers library without added special tokens: special tokens
    spelled out in a text get their own id. A null text counts as empty; repeated
    rows come back repeated and other columns are ignored.
    """
    codec = Codec(docs.sparkSession, vocabulary)
    return docs.select(F.col(id_col), codec.round_trip(F.col(text_col)).alias("__coded")).select(id_col, "__coded.ids", "__coded.decoded")


def round_trip_job(spark, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the decoded text."""
    coded = tokenise(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
