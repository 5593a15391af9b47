"""Find every stretch of symbols of a given length that a corpus holds more than once.

A window is ``length`` consecutive symbols of one document.  Three ideas keep
the work in proportion to the text:

* Names: a stretch of 3, 9, 27, ... symbols is named by the names of its three
  thirds, so that a window or more is compared by a few numbers.
* Samples: each window points at one short stretch inside it, the one of least
  name.  Equal windows point at the same place within them, so the sampled
  places cover all possible matches.  Neighbouring windows mostly share theirs
  and travel as one row.  A row is named by all that its windows are sure to
  have in common, which tells most chance matches of short stretches apart.
* Rows whose whole surroundings agree are settled together.  Only at the edges
  of a repeat, where surroundings differ, are single windows compared.

Places are ordered by doc_id, then by a hash of the text where several texts
share a doc_id, then by position; a missing doc_id comes first.  Rows with the
same doc_id and text count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrlake.llm.text import map_batches, utf8
from cdrlake.sources.staging import Workspace, stored

#: Symbols that are handled at a time: short texts together, long ones in segments.
SEGMENT = 1 << 15

#: Parts of a window by where its sample lies; the more, the longer the stretches that name a row, and the more rows.
BANDS = 3

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 20) - 1)

#: Turns texts into functions that give the symbols of one text; made once for each batch.
Symbols = Callable[[], Callable[[bytes], np.ndarray]]


def joined_names(*parts: np.ndarray) -> np.ndarray:
    """One name for stretches that stand at given distances, from their names."""
    total = parts[0] * _FACTOR
    for part in parts[1:]:
        total += part
        total *= _FACTOR
    total ^= total >> np.uint64(32)
    total *= _FACTOR
    total ^= total >> np.uint64(29)
    return total


def stretch_names(symbols: np.ndarray, length: int) -> tuple[int, list[np.ndarray]]:
    """The greatest power of three up to ``length``, and the names of all such stretches and of those 3, 9, ... times shorter."""
    size, names = 1, [symbols]
    while 3 * size <= length:
        n = len(names[0]) - 2 * size
        names.insert(0, joined_names(names[0][:n], names[0][size:size + n], names[0][2 * size:]))
        size *= 3
    return size, names


def window_names(names: np.ndarray, size: int, length: int) -> np.ndarray:
    return joined_names(names[:len(names) - (length - size)], names[length - size:])


def blocks(pieces: Iterable[tuple[int, int, np.ndarray]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Pieces of texts (row of the text, place in it, symbols) end to end, about ``SEGMENT`` symbols at a time.

    Yields the rows, the places, where each piece starts and the last one ends, and the symbols.
    """
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += len(piece[2])
        if size >= SEGMENT:
            yield _end_to_end(held)
            held, size = [], 0
    if held:
        yield _end_to_end(held)


def _end_to_end(held: list[tuple[int, int, np.ndarray]]) -> tuple[np.ndarray, ...]:
    rows, places, parts = zip(*held)
    return np.array(rows), np.array(places), np.cumsum([0, *map(len, parts)]), np.concatenate(parts)


def sampled_rows(symbols: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Piece, first window, number of windows, name of what they have in common and name of the surroundings.

    Each row stands for neighbouring windows whose sample is one and lies in the
    same band of them; together the rows hold each window of a piece once.
    """
    size, (names, *smaller) = stretch_names(symbols, length)
    thirds, third = (smaller or [names])[0], max(size // 3, 1)
    samples = ([names] + smaller)[:3][-1]
    n = len(symbols) - length + 1
    width = len(samples) - n + 1
    lowest = (samples & ~_PLACE) | np.arange(len(samples), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    lowest = np.minimum(lowest[:n], lowest[width - reach:width - reach + n])
    at = (lowest & _PLACE).astype(np.int32)
    band_width = -(-width // BANDS)
    band = (at - np.arange(n, dtype=np.int32)) // np.int32(band_width)
    closes = starts[1:] - length + 1
    opens = np.append(True, (at[1:] != at[:-1]) | (band[1:] != band[:-1]))
    opens[starts[:-1]] = opens[closes[:-1]] = True
    first = np.flatnonzero(opens)
    end = np.append(first[1:], n)
    piece = np.searchsorted(starts, first, "right") - 1
    inside = first < closes[piece]
    first, end, piece = first[inside], end[inside], piece[inside]
    at, band = at[first].astype(np.int64), band[first].astype(np.int64)
    last = end - 1 + length - size
    cover = [names[np.minimum(first + step, last)] for step in range(0, 2 * length, size)]
    around = joined_names(*cover, names[last], (end - first).astype(np.uint64), (at - first).astype(np.uint64))
    # What every window with its sample in this band holds, whichever of them the row has.
    begin = at - band * band_width
    close = at - np.minimum((band + 1) * band_width, width) + 1 + length - third
    common = joined_names(thirds[begin], thirds[(begin + close) // 2], thirds[close], band.astype(np.uint64))
    return piece, first, end - first, common, around


def _keyed(documents: DataFrame) -> DataFrame:
    """doc_id, part (tells texts of one doc_id apart) and the text as bytes."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), _part().alias("part"), utf8().alias("text"))


def _part() -> Column:
    return F.xxhash64(utf8()).bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")


def _sampled(documents: DataFrame, symbols: Symbols, length: int) -> DataFrame:
    def segments(texts: list[bytes]) -> Iterator[tuple[int, int, np.ndarray]]:
        read = symbols()
        for row, text in enumerate(texts):
            coded = read(text)
            for begin in range(0, len(coded) - length + 1, SEGMENT):
                yield row, begin, coded[begin:begin + SEGMENT + length - 1]

    def sample(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = []
        for rows, places, starts, joined in blocks(segments(batch.column("text").to_pylist())):
            piece, first, count, name, around = sampled_rows(joined, starts, length)
            made.append((rows[piece], first - starts[piece] + places[piece], count, name.view(np.int64), around.view(np.int64)))
        if not made:
            return None
        rows, first, count, name, around = map(np.concatenate, zip(*made))
        rows = pa.array(rows)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(rows), batch.column("part").take(rows), pa.array(first.astype(np.int32)),
             pa.array(count.astype(np.int32)), pa.array(name), pa.array(around)],
            ["doc_id", "part", "first", "count", "name", "around"])

    return _keyed(documents).mapInArrow(
        map_batches(sample), "doc_id long, part int, first int, count int, name long, around long")


def _single_windows(documents: DataFrame, rows: DataFrame, symbols: Symbols, length: int) -> DataFrame:
    """Name and place of each window that ``rows`` stand for."""
    def stretches(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
        read = symbols()
        for row, (text, runs) in enumerate(zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist())):
            coded = read(text)
            for first, end in merged_runs(runs):
                for begin in range(first, end, SEGMENT):
                    yield row, begin, coded[begin:min(begin + SEGMENT, end) + length - 1]

    def windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = []
        for rows, places, starts, joined in blocks(stretches(batch)):
            size, (names, *_) = stretch_names(joined, length)
            counts = np.diff(starts) - length + 1
            piece = np.repeat(np.arange(len(counts)), counts)
            within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
            made.append((rows[piece], within + places[piece],
                         window_names(names, size, length)[within + starts[piece]].view(np.int64)))
        rows, first, name = map(np.concatenate, zip(*made))
        rows = pa.array(rows)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(rows), batch.column("part").take(rows), pa.array(first.astype(np.int32)),
             pa.array(name)], ["doc_id", "part", "first", "name"])

    runs = rows.groupBy("doc_id", "part").agg(
        F.collect_set(F.struct(F.col("first").alias("start"), (F.col("first") + F.col("count")).alias("end"))).alias("runs"))
    texts = _keyed(documents).dropDuplicates(["doc_id", "part"])
    return _on_document(texts, runs, "inner").mapInArrow(
        map_batches(windows), "doc_id long, part int, first int, name long")


def _on_document(texts: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    other = rows.withColumnsRenamed({"doc_id": "__doc_id", "part": "__part"})
    return texts.join(other, F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.col("part") == F.col("__part")), how).drop(
        "__doc_id", "__part")


def repeated_stretches(documents: DataFrame, symbols: Symbols, length: int, spare_first: bool) -> DataFrame:
    """doc_id, part and ``runs``: start and end of stretches covered by repeated windows, unordered and overlapping.

    With ``spare_first``, the first place of each window isn't a repeat.
    """
    with Workspace(documents.sparkSession, "repeats") as work:
        # Of all the tables on the way, only the stretches found stay on disk.
        return stored(_repeated(documents, symbols, length, spare_first, work.stored), "stretches")


def _repeated(documents: DataFrame, symbols: Symbols, length: int, spare_first: bool,
              keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    place = F.struct("doc_id", "part", "first")
    rows = _sampled(documents, symbols, length)
    # The sides that rows meet are stored first, so that Spark can split a hot name's rows over several tasks.
    again = keep(rows.groupBy("name").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("name"))
    rows = keep(rows.join(again.hint("shuffle_hash"), "name"))
    groups = rows.groupBy("name", "around").agg(F.min(place).alias("low"), F.max(place).alias("high"))
    mixed_names = groups.groupBy("name").agg(F.min("around").alias("a"), F.max("around").alias("b")).where("a != b").select(
        "name", F.lit(True).alias("open"))
    groups = keep(groups.join(mixed_names, "name", "left"))
    known = keep(rows.join(groups, ["name", "around"]).select(
        "doc_id", "part", "first", "count", (place == F.col("low")).alias("is_first"),
        (F.col("low") != F.col("high")).alias("repeated"), F.coalesce("open", F.lit(False)).alias("open")))
    whole = known.where(~F.col("is_first") if spare_first else F.col("repeated")).select(
        "doc_id", "part", F.col("first").alias("start"), (F.col("first") + F.col("count") - 1 + length).alias("end"))
    # One row of each group stands for it where single windows are compared.
    windows = keep(_single_windows(documents, known.where("is_first and open"), symbols, length))
    first_place = [F.min(place).alias("low")] if spare_first else []
    shared = keep(windows.groupBy("name").agg(F.count(F.lit(1)).alias("times"), *first_place).where("times > 1").drop("times"))
    single = windows.join(shared, "name").where((place != F.col("low")) if spare_first else F.lit(True)).select(
        "doc_id", "part", F.col("first").alias("start"), (F.col("first") + length).alias("end"))
    return whole.union(single).groupBy("doc_id", "part").agg(F.collect_list(F.struct("start", "end")).alias("runs"))


def merged_runs(runs: list[dict] | None) -> list[tuple[int, int]]:
    """Runs in order, without overlaps; runs that touch become one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((run["start"], run["end"]) for run in runs or []):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def without_runs(documents: DataFrame, stretches: DataFrame, cut: Callable[[bytes, list], tuple]) -> DataFrame:
    """doc_id, n_symbols, n_removed, n_spans and ``kept``, what is left of each text.

    ``cut`` gives the number of symbols of a text and what is left without the given runs.
    """
    def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            runs = merged_runs(runs)
            size, kept = cut(text, runs)
            made.append((size, sum(end - start for start, end in runs), len(runs), kept))
        sizes, removed, spans, kept = zip(*made)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
            ["doc_id", "n_symbols", "n_removed", "n_spans", "kept"])

    joined = _on_document(_keyed(documents), stretches, "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(map_batches(apply), "doc_id long, n_symbols long, n_removed long, n_spans long, kept binary")
