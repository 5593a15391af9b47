"""Remove every stretch of bytes that the corpus held before.

Equal windows of bytes are found by grouping hashes of stretches sampled from
them, as ``cdrlake.llm.repeats`` describes.  There is no suffix array: no
suffixes are sorted, and no neighbours in such an order are compared.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from cdrlake.llm.repeats import repeated_stretches, without_runs

#: Stretches of at least so many bytes are removed where they occur again.
LEAST_BYTES = 100

_BYTES = np.array([xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64)


def _byte_symbols():
    return lambda text: _BYTES[np.frombuffer(text, np.uint8)]


def _cut_bytes(text: bytes, runs: list[tuple[int, int]]) -> tuple[int, bytes]:
    edges = [0, *(edge for run in runs for edge in run), len(text)]
    return len(text), b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_earlier_bytes(documents: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """What is left of each text without bytes covered by ``least_bytes`` that also start earlier.

    Returns doc_id, n_symbols (bytes), n_removed, n_spans (removed runs) and
    kept (bytes; a cut may fall inside a character).  Earlier means at a smaller
    doc_id, or in the same text further left.  Stretches are judged on the
    input and never cross documents; missing texts are empty.
    """
    return without_runs(documents, repeated_stretches(documents, _byte_symbols, least_bytes, spare_first=True), _cut_bytes)
