"""Statistics of a document's words, lines and characters.

They feed the quality classifier and the quality rules.  Only the text counts;
an empty text has zeros throughout.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from cdrlake.llm.text import WordHashes, shingles

#: Characters that count as symbols.
SYMBOLS = b"#*$%&|<>"

#: Counts that the quality rules report, in the order of ``rule_counts``.
RULE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: What ``document_statistics`` returns, in order.
STATISTICS = ("log_words", "mean_word", "longest_word", "symbols", "upper", "digits", "stops",
              "commas", "shouts", "bars", "dup_lines", "repeat_words", "distinct_words",
              "doubled_words", "commonest_word", "words_per_line", "marked_words", "worst_line")

_SPACES = b" \t\n\x0b\x0c\r"


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_IS_SPACE, _IS_SYMBOL = _table(_SPACES), _table(SYMBOLS)
_IS_MARK = _table(SYMBOLS + b"!@^~_=+{}[]\\")


def repeated_words(hashes: np.ndarray, size: int = 5) -> int:
    """Words inside a ``size``-word window that the text holds twice or more."""
    windows = shingles(hashes, size)
    if len(windows) < 2:
        return 0
    _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[which] > 1)
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int((np.cumsum(edges) > 0).sum())


def rule_counts(text: bytes, hashes: np.ndarray) -> tuple[int, int, int, int, int]:
    """``RULE_COUNTS`` of one text, given the hashes of its words."""
    codes = np.frombuffer(text, np.uint8)
    characters = int(((codes & 0xC0) != 0x80).sum()) - int(_IS_SPACE[codes].sum())
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    return (len(hashes), characters, int(_IS_SYMBOL[codes].sum()),
            len(lines) - len(set(lines)), repeated_words(hashes))


def document_statistics(text: bytes, words: list[bytes], hashes: np.ndarray,
                        counts: tuple[int, int, int, int, int]) -> list[float]:
    """``STATISTICS`` of one text, given its words, their hashes and its rule counts."""
    n, word_chars, symbols, dup_lines, repeats = counts
    if not n:
        return [0.0] * len(STATISTICS)
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    marks = [_IS_MARK[np.frombuffer(line, np.uint8)].mean() for line in lines]
    lengths = np.fromiter(map(len, words), np.int64, n)
    _, count = np.unique(hashes, return_counts=True)
    last = np.fromiter((word[-1] for word in words), np.uint8, n)
    return [float(np.log1p(n)), word_chars / n, float(np.log1p(lengths.max())), symbols / word_chars,
            seen[65:91].sum() / word_chars, seen[48:58].sum() / word_chars, seen[46] / n, seen[44] / n,
            seen[33] / n, seen[124] / n, dup_lines / len(lines), repeats / n, len(count) / n,
            float((hashes[1:] == hashes[:-1]).sum()) / n, count.max() / n, float(np.log1p(n / len(lines))),
            float(_IS_MARK[last].mean()), float(max(marks))]


def statistics_of(texts: Iterable[bytes], cache: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Rule counts and statistics of many texts, one row each."""
    counts, values = [], []
    for text in texts:
        words = text.split()
        hashes = cache.of(words)
        counts.append(rule_counts(text, hashes))
        values.append(document_statistics(text, words, hashes, counts[-1]))
    return (np.array(counts, np.int64).reshape(-1, len(RULE_COUNTS)),
            np.array(values, np.float64).reshape(-1, len(STATISTICS)))
