"""Words, lines and hashes of UTF-8 texts, as numpy arrays.

A word is a run of characters other than the space and the control characters
09 to 0D, which is what ``bytes.split()`` yields.  Word and shingle hashes have
64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct words whose hashes one Python worker keeps at a time.
CACHED_WORDS = 500_000

_MIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def utf8(column: str = "text") -> Column:
    """The text as bytes; a missing text is empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


class WordHashes(dict):
    """Word to 64-bit hash; starts afresh when it holds ``CACHED_WORDS``."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX[0]
    values ^= values >> np.uint64(27)
    values *= _MIX[1]
    values ^= values >> np.uint64(31)
    return values


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words, in order; none if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    value = hashes[:n].copy()
    for k in range(1, size):
        value = mixed(value) + hashes[k:k + n]
    return mixed(value)


def map_batches(function: Callable[[pa.RecordBatch], pa.RecordBatch | None]):
    """A ``mapInArrow`` function that turns each batch into one batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = function(batch)
            if made is not None and made.num_rows:
                yield made
    return run


def with_text_columns(documents: DataFrame, added: dict[str, str],
                      start: Callable[[], Callable[[list[str]], list[pa.Array]]]) -> DataFrame:
    """``documents`` with columns made from ``text``, which replace those of the same names.

    ``start`` runs once in each task and gives the function that turns many texts
    into the columns of ``added`` (name to type).  A missing text is empty.
    The workers hold each text once, within its row.
    """
    kept = documents.drop(*added)
    rows = kept.select(F.struct("*").alias("row"))
    schema = rows.select("row", *(F.lit(None).cast(kind).alias(name) for name, kind in added.items())).schema
    place = [name.lower() for name in kept.columns].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = None
        for batch in batches:
            function = function or start()
            texts = batch.column("row").field(place).fill_null("").to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("row"), *function(texts)], schema.names)

    return rows.mapInArrow(run, schema).select("row.*", *added)
