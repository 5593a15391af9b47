"""Find documents that hold benchmark questions, also with other names and numbers.

Numbers, units after numbers and names become typed placeholders.  Windows of
the resulting templates are looked up among those of the benchmark, and a match
counts only if the values of its placeholders can be exchanged one for one: the
same value in the question always stands for the same value in the document.
Windows of the literal words are looked up too: which words are names depends on
the text around them, and a short question may have little but placeholders.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlake.llm.text import CACHED_WORDS, map_batches, shingles

#: Words in a window, and how many of them must not be placeholders if any is.
WINDOW, LEAST_FIXED = 10, 5

#: Shorter items, such as "Yes", stand in too many texts to tell anything, and are not looked for.
LEAST_WORDS = 5

#: Leading bits of a window's hash that every task can look up before anything is joined: 8 MB for any benchmark.
FILTER_BITS = 26

#: Units of measure and money that may follow a number.
UNITS = frozenset("""
    mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg t gram grams kilogram kilograms ton tons
    pound pounds ounce ounces ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes
    h hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent degrees
    """.split())

_CAPITAL, _ENDS, _NUMBER, _UNIT, _EMPTY = 1, 2, 4, 8, 16
_FLAGS = np.uint64(31)
_SLOTS = {name: np.uint64(xxhash.xxh3_64_intdigest(name) & ~31) for name in ("number", "unit", "name")}
_AROUND = ".,;:!?\"'()[]{}«»“”„‘’*_-–—…¿¡$€£%"


class _Tokens(dict):
    """Token to its word's hash, whose low bits tell what kind of word it is."""

    def __missing__(self, token: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        core = token.strip(_AROUND)
        word = core.lower()
        value = self[token] = (xxhash.xxh3_64_intdigest(word) & ~31
                               | _CAPITAL * core[:1].isupper() | _ENDS * (token.rstrip("\"')]»”’")[-1:] in tuple(".!?:"))
                               | _NUMBER * (core[:1].isdigit()) | _UNIT * (word in UNITS) | _EMPTY * (not core))
        return value


def template(text: str, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Hashes of a text's words, the same with placeholders, which of them are such, and the words.

    A name is a capitalised word inside a sentence, and the same word elsewhere
    in the text.  Case and punctuation around words don't count.
    """
    words = text.replace("\n", " . ").split()
    coded = np.fromiter(map(tokens.__getitem__, words), np.uint64, len(words))
    flags = (coded & _FLAGS).astype(np.int64)
    starts = np.ones(len(words), bool)
    starts[1:] = flags[:-1] & _ENDS > 0
    full = flags & _EMPTY == 0
    kept = np.flatnonzero(full)
    coded, flags, starts = coded[kept] & ~_FLAGS, flags[kept], starts[kept]
    number = flags & _NUMBER > 0
    capital = flags & _CAPITAL > 0
    name = capital & ~number & np.isin(coded, coded[capital & ~starts])
    unit = flags & _UNIT > 0
    unit[1:] &= number[:-1]
    unit[:1] = False
    literal = coded
    for which, kind in ((name, "name"), (unit, "unit"), (number, "number")):
        coded = np.where(which, _SLOTS[kind], coded)
    return literal, coded, name | unit | number, [words[i] for i in kept]


def template_windows(texts: DataFrame, key: str, sizes: Iterable[int] = (),
                     marks: np.ndarray | None = None) -> DataFrame:
    """Windows of each text: ``key``, ``size``, ``window``, the values in its ``slots`` and ``literal``.

    Each window is returned with its literal words and no slots, and with
    placeholders if it has any and at least ``LEAST_FIXED`` other words;
    ``literal`` is the same for both.  Without ``sizes``, windows have ``WINDOW``
    words, and a shorter text is one window.  With ``marks`` (see :func:`window_marks`),
    only windows that are marked there are returned.
    """
    sizes = sorted(set(sizes))
    schema = (f"{key} {texts.schema[key].dataType.simpleString()}, size int, window long, slots array<string>, "
              "literal long")

    def windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, rows, made = _Tokens(), [], ([], [], [], [])
        for row, text in enumerate(batch.column("text").to_pylist()):
            words_only, coded, slot, words = template(text, tokens)
            filled = np.concatenate([[0], np.cumsum(slot)])
            for size in sizes or [min(WINDOW, len(words))]:
                if not 0 < size <= len(words):
                    continue
                # Both kinds at once; windows across the seam are left out.
                both = shingles(np.concatenate([words_only, coded]), size)
                wanted = np.ones(len(both), bool)
                if marks is not None:
                    place = both >> np.uint64(64 - FILTER_BITS)
                    wanted = marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0
                    if not wanted.any():
                        continue
                literal = both[:len(words) - size + 1]
                slots = filled[size:] - filled[:-size]
                for found, good in ((literal, wanted[:len(literal)]),
                                    (both[len(words):], wanted[len(words):] & (slots > 0) & (size - slots >= LEAST_FIXED))):
                    for at in np.flatnonzero(good):
                        rows.append(row)
                        made[0].append(size)
                        made[1].append(found[at].view(np.int64))
                        made[2].append([] if found is literal else
                                       [words[i].strip(_AROUND).lower() for i in range(at, at + size) if slot[i]])
                        made[3].append(literal[at].view(np.int64))
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(made[0], pa.int32()),
             pa.array(made[1], pa.int64()), pa.array(made[2], pa.list_(pa.string())), pa.array(made[3], pa.int64())],
            [key, "size", "window", "slots", "literal"])

    return (texts.where(F.col("text").isNotNull()).select(key, "text").mapInArrow(map_batches(windows), schema))


def window_marks(windows: DataFrame) -> np.ndarray:
    """A bit for each value of the leading ``FILTER_BITS`` bits of a hash: 1 if a ``window`` has it.

    A window without a mark is none of them; one with a mark may be.  The size
    is the same for any number of windows.
    """
    # The functions count places and parts from 1.
    place = F.shiftrightunsigned("window", 64 - FILTER_BITS) + 1
    parts = windows.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    marks = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for row in parts:
        bits = np.frombuffer(row["bits"], np.uint8)
        marks[(row["part"] - 1) * len(bits):row["part"] * len(bits)] = bits
    return marks


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """text_key (a digest of the text), item_id and windows: how many of an item's windows a text holds.

    Items shorter than a window are looked up whole, from ``LEAST_WORDS`` words.
    A window that several items have counts for each of them.  Missing texts
    and items hold nothing.
    """
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    wanted = template_windows(items, "item_id").where(F.col("size") >= LEAST_WORDS).distinct()
    sizes = [row["size"] for row in wanted.select("size").distinct().collect()]  # at most WINDOW rows
    keyed = documents.select(F.md5(F.col("text").cast("binary")).alias("text_key"), "text")
    found = (template_windows(keyed, "text_key", sizes or [WINDOW], window_marks(wanted)).drop("literal")
             .withColumnRenamed("slots", "values").distinct())
    pairs = F.size(F.array_distinct(F.arrays_zip("slots", "values")))
    matched = found.join(wanted, ["size", "window"]).where(
        (F.size("slots") == F.size("values")) & (pairs == F.size(F.array_distinct("slots")))
        & (pairs == F.size(F.array_distinct("values"))))
    return matched.groupBy("text_key", "item_id").agg(F.count_distinct("literal").alias("windows"))


def leaked_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item it holds: doc_id, item_id and how many of the item's windows."""
    return (documents.where(F.col("text").isNotNull())
            .select("doc_id", F.md5(F.col("text").cast("binary")).alias("text_key"))
            .join(find_leaks(documents, benchmark), "text_key")
            .select("doc_id", "item_id", "windows"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = find_leaks(documents, benchmark).select(F.col("text_key").alias("__leak")).distinct()
    key = F.coalesce(F.md5(F.col("text").cast("binary")), F.lit(""))
    return documents.withColumn("__key", key).join(leaks, F.col("__key") == F.col("__leak"), "left_anti").select(
        *documents.columns)
