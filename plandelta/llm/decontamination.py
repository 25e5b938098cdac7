"""Find documents that contain a benchmark question, also with other values put in.

Numbers, units and names are replaced by typed placeholders, so a question and a copy
of it with new values share their template. Windows of the template are joined by
hash. A copy must also be consistent: each value of the question stands for one value in
that copy. A document can hold several copies, and each is looked at by itself.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from plandelta.session import materialise

WINDOW = 5  # words
MIN_SHARE = 0.8  # of a question's windows, and of its values
MIN_PLAIN = 3  # words beside placeholders; windows with fewer keep their values as written
FILTER_BITS = 22  # windows are first looked up in a table of 2**22 marks
KEPT_WORDS = 1_000_000
EDGES = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])) + "«»“”„‘’…¿¡–—"
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(?:st|nd|rd|th|%)?", re.I)
#: Numbers written as words. "One" alone is mostly a pronoun.
NUMBER_WORDS = frozenset("""one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen
nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen""".split())
#: Units of measure, time and money that often stand behind a number.
UNITS = frozenset("""mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l gal s sec min h hr hrs ms mph kmh hz khz mhz ghz v w kw mw j kj cal
kcal pa k b kb mb gb tb usd eur gbp inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer
kilometers gram grams kilogram kilograms ounce ounces pound pounds litre litres liter liters gallon gallons second seconds minute minutes
hour hours day days week weeks month months year years dollar dollars euro euros cent cents percent degrees""".split())
FACTORS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(64)], np.uint64)


NUMBER_FORM, UNIT_FORM, NAME_FORM = (xxhash.xxh64_intdigest(x) | 1 for x in ("<number>", "<unit>", "<name>"))
STRANGE, BLANK = 0, 2  # words that no question has, and bare punctuation; one more if a sentence ends there


def is_number(core: str) -> bool:
    """Whether a word without punctuation around it is a number, in digits or spelled out, such as twenty-five."""
    low = core.lower()
    return bool(NUMBER.fullmatch(core)) or low != "one" and NUMBER_WORDS.issuperset(low.split("-"))


def word_hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word.strip(EDGES).lower()) | 1


class Canon(dict):
    """Numbers words by their template form, at the start of a sentence and inside one.

    With ``known``, a table of marks for the words of all questions, other words are only told apart where
    they could fill a placeholder.
    """

    def __init__(self, known: bytes | None):
        self.known, self.words = known, [""] * 4
        self.forms = np.zeros((1024, 6), np.uint64)  # as written, first, inner, slot if first, slot if inner, ends a sentence
        self.forms[[1, 3], 5] = 1

    def __missing__(self, word: str) -> int:
        core = word.strip(EDGES)
        low = core.lower()
        ends = word.rstrip("\"'”’)]")[-1:] in (".", "!", "?", ":")
        kind = NUMBER_FORM if is_number(core) else UNIT_FORM if low in UNITS else 0
        name = kind or (NAME_FORM if core != low and core[0].isupper() and not core.isupper() else 0)
        own = xxhash.xxh64_intdigest(low) | 1
        if not core:
            at = BLANK + ends
        elif self.known and not name and not self.known[own >> (64 - FILTER_BITS)]:
            at = STRANGE + ends
        else:
            at = len(self.words)
            self.words.append(low)
            if at == len(self.forms):
                self.forms = np.concatenate([self.forms, np.zeros_like(self.forms)])
            self.forms[at] = own, kind or own, name or own, bool(kind), bool(name), ends
        self[word] = at
        return at


def _windows(canon: Canon, texts: list[str], marks: np.ndarray | None) -> pd.DataFrame:
    """Template windows of each text: row, window, place and values of the slots. With ``marks``, all places of the
    windows in it, else the first place of every window."""
    split = [t.split() for t in texts]
    row = np.repeat(np.arange(len(split)), [len(w) for w in split])
    at = np.fromiter(map(canon.__getitem__, chain.from_iterable(split)), np.int64, len(row))
    first = np.ones(len(at), bool)
    first[1:] = (row[1:] != row[:-1]) | (canon.forms[at[:-1], 5] == 1)
    some = at & ~1 != BLANK
    row, at, first = row[some], at[some], first[some]
    sizes = np.bincount(row, minlength=len(texts))
    begins = np.cumsum(sizes) - sizes
    strange = np.cumsum(np.append(0, at < BLANK))
    start = np.arange(len(row))
    width = np.minimum(WINDOW, sizes[row])  # a shorter text is one window
    start = start[(start + width <= (begins + sizes)[row]) & (strange[np.minimum(start + width, len(row))] == strange[start])]
    width = width[start]
    forms = canon.forms[at]
    slot = np.where(first, forms[:, 3], forms[:, 4]).astype(bool)
    form = np.where(first, forms[:, 1], forms[:, 2])
    template, written, slots = np.zeros(len(start), np.uint64), np.zeros(len(start), np.uint64), np.zeros(len(start), np.int64)
    for k in range(WINDOW):
        here = np.minimum(start + k, len(row) - 1)
        inside = k < width
        template += np.where(inside, form[here] * FACTORS[k + 1], 0)
        written += np.where(inside, forms[here, 0] * FACTORS[k + 1], 0)
        slots += inside & slot[here]
    loose = width - slots >= np.minimum(MIN_PLAIN, width)
    key = np.where(loose, template, written ^ np.uint64(0x5BD1E995))
    key ^= key >> np.uint64(29)
    if marks is not None:
        hit = marks[(key >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
        start, width, key, loose = start[hit], width[hit], key[hit], loose[hit]
    values = [[canon.words[at[i]] for i in range(a, a + n) if slot[i]] if free else []
              for a, n, free in zip(start, width, loose)]
    found = pd.DataFrame({"row": row[start], "key": key.view(np.int64), "at": start - begins[row[start]], "slots": pd.Series(values, dtype=object)})
    return found if marks is not None else found[~found.duplicated(["row", "key"])]


def template_windows(texts: DataFrame, marks=None) -> DataFrame:
    """Windows ``(id, sum, key, at, slots)`` of a table ``(id, sum, text)``; ``marks`` holds the broadcast
    marks of the words and of the windows to look for."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, wanted = marks.value if marks else (None, None)
        canon = Canon(known)
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.iloc[start:start + 200]
                canon = canon if len(canon) < KEPT_WORDS else Canon(known)
                found = _windows(canon, part["text"].tolist(), wanted)
                own = part.iloc[found.pop("row").to_numpy()][["id", "sum"]].reset_index(drop=True)
                yield pd.concat([own, found.reset_index(drop=True)], axis=1)

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(of, f"id {kind}, sum long, key long, at long, slots array<string>")


def _word_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of the words of all texts, split as for the windows."""
    for batch in batches:
        words = set(chain.from_iterable(map(str.split, batch["text"])))
        yield pd.DataFrame({"key": np.array([word_hash(w) for w in words], np.uint64).view(np.int64)})


def _marks(keys: DataFrame) -> np.ndarray:
    """A fixed number of marks, those of the leading bits of all keys set."""
    marks = np.zeros(1 << FILTER_BITS, bool)
    at = keys.select(F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("at")).distinct()  # at most 2**22 numbers
    marks[at.toPandas()["at"].to_numpy(np.int64)] = True
    return marks


def _agreement(hits: list, of: int, min_share: float) -> bool | None:
    """Whether a copy of the item has all its values; None if no copy is consistent.

    ``hits`` are the places of the item's ``of`` windows in the document. Windows of one copy are equally far from their
    places in the item, up to words put in or left out.
    """
    own, places = {}, {}
    for hit in hits:
        own[hit.item_at] = hit.item_slots
        places.setdefault(hit.item_at, {})[hit.at - hit.item_at] = hit.slots
    shifts = Counter(shift for slots in places.values() for shift in slots)
    # every gap costs a copy WINDOW - 1 windows, so one of its unbroken stretches has at least so many
    stretch = min_share * of / (1 + (1 - min_share) * of / (WINDOW - 1))
    ordered = {at: sorted(slots) for at, slots in places.items()}
    reach = (max(places) + WINDOW) / 2  # another copy is farther away
    verdict = None
    for copy in [s for s, n in shifts.items() if n >= stretch] or [shifts.most_common(1)[0][0]]:
        nearest = {}
        for at, known in ordered.items():
            i = bisect_left(known, copy)
            nearest[at] = min(known[max(0, i - 1):i + 1], key=lambda shift: abs(shift - copy))
        near = {at: shift for at, shift in nearest.items() if abs(shift - copy) < reach}
        chosen = near if len(near) >= min_share * of else nearest
        pairs = Counter(pair for at, shift in chosen.items() for pair in zip(own[at], places[at][shift]))
        most: dict[str, int] = {}
        for (value, _), n in pairs.items():
            most[value] = max(n, most.get(value, 0))
        if sum(most.values()) >= min_share * sum(pairs.values()):
            verdict = all(value == other for value, other in pairs)
            if verdict:
                return True
    return verdict


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``id_col, item_col, share, verbatim``: the share of the item's distinct windows
    of five template words found in the document, at least ``min_share``, and whether all its values
    are the same too in one copy. Where values differ, each value of the item must stand for one value of a copy, in
    the same share of cases. Items and documents of fewer words are one window. Null
    and blank texts match nothing. Equal rows are reported once; other columns are ignored.
    """
    def rows(table: DataFrame, key: str, text: str) -> DataFrame:
        return table.where(F.col(text).isNotNull()).select(F.col(key).alias("id"), F.xxhash64(text).alias("sum"), F.col(text).alias("text"))

    spark = docs.sparkSession
    items = template_windows(rows(benchmark, item_col, item_text_col)).select(
        F.col("id").alias("item"), F.col("sum").alias("item_sum"), "key", F.col("at").alias("item_at"), F.col("slots").alias("item_slots")).distinct()
    per_item = Window.partitionBy("item", "item_sum")
    items = items.withColumn("common", F.count("*").over(Window.partitionBy("key"))).withColumn("of", F.count("*").over(per_item))
    # an item in a document shows at least one of its rarest windows, for only so many may be missing
    rare = F.row_number().over(per_item.orderBy("common", "key")) <= F.col("of") - F.ceil(F.col("of") * min_share) + 1
    items = materialise(items.withColumn("rare", rare), "item-windows")
    words = benchmark.where(F.col(item_text_col).isNotNull()).select(F.col(item_text_col).alias("text")).mapInPandas(_word_keys, "key long")
    marks = spark.sparkContext.broadcast((_marks(words).tobytes(), _marks(items)))
    hits = materialise(template_windows(rows(docs, id_col, text_col), marks), "document-windows")

    likely = hits.select("id", "sum", "key").join(items.where("rare").select("key", "item", "item_sum"), "key").drop("key").distinct()
    likely = likely.withColumnsRenamed({"id": "doc", "sum": "doc_sum"})
    same_doc = F.col("id").eqNullSafe(F.col("doc")) & (F.col("sum") == F.col("doc_sum"))
    shared = (likely.join(hits, same_doc).select("doc", "doc_sum", F.col("item").alias("i"), F.col("item_sum").alias("s"), F.col("key").alias("k"), "at", "slots")
              .join(items, (F.col("k") == F.col("key")) & F.col("i").eqNullSafe(F.col("item")) & (F.col("s") == F.col("item_sum"))))
    pair = ["doc", "doc_sum", "item", "item_sum"]
    agreement = F.udf(lambda hits, of: _agreement(hits, of, min_share), "boolean")
    found = (shared.groupBy(*pair, "of").agg(F.size(F.collect_set("key")).alias("n"), F.collect_list(F.struct("item_at", "item_slots", "at", "slots")).alias("hits"))
             .where(F.col("n") >= min_share * F.col("of")))
    return (found.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), (F.col("n") / F.col("of")).alias("share"), agreement("hits", "of").alias("verbatim"))
            .where("verbatim is not null"))


def decontamination_job(spark, data_dir: str) -> DataFrame:
    """Every document with the benchmark items it contains."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
