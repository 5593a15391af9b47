"""Remove passages of words that occur more than once, at all their places.

Documents meet on winnowed anchors, short runs of words that any shared passage
must have in common.  From an anchor the match is extended to both sides as far
as the surroundings agree, and passages over the threshold are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cdrlake.llm.repeats import repeated_stretches, without_runs
from cdrlake.llm.text import WordHashes

#: Passages of at least so many words are removed.
LEAST_WORDS = 35


def _word_symbols():
    words = WordHashes()
    return lambda text: words.of(text.split())


def _cut_words(text: bytes, runs: list[tuple[int, int]]) -> tuple[int, bytes]:
    words = text.split()
    edges = [0, *(edge for run in runs for edge in run), len(words)]
    return len(words), b" ".join(word for a, b in zip(edges[::2], edges[1::2]) for word in words[a:b])


def remove_repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """What is left of each text without words covered by ``least_words`` that also start elsewhere.

    Returns doc_id, n_symbols (words), n_removed, n_spans (removed runs) and
    kept (the other words, joined by spaces, as bytes).  Elsewhere includes the
    same text.  Passages are judged on the input and never cross documents; a
    missing text has no words.
    """
    return without_runs(documents, repeated_stretches(documents, _word_symbols, least_words, spare_first=False), _cut_words)
