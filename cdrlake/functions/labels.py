"""Metric series labels.

A series' labels are stored as text, ``name=value`` pairs sorted by name and
joined by ',' (names and values hold no ',' or '=').  Reading one label is a
regular-expression extraction, which stays inside generated code; a missing
label reads as the empty string, as in the monitoring query language.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_value(labels, name: str) -> Column:
    """Value of one label, '' when the series lacks it."""
    pattern = r"(?:^|,)" + re.escape(name) + r"=([^,]*)"
    return F.regexp_extract(_col(labels), pattern, 1)


def has_label(labels, name: str) -> Column:
    """True when the series carries the label at all."""
    return _col(labels).rlike(r"(?:^|,)" + re.escape(name) + r"=")


def labels_text(pairs: Sequence[tuple[str, Column]]) -> Column:
    """Labels text from (name, value) pairs, keeping only non-empty values.

    Names are emitted sorted, in the same form as the stored labels.
    """
    parts = [F.when(value != F.lit(""), F.concat(F.lit(name + "="), value))
             for name, value in sorted(pairs, key=lambda p: p[0])]
    if not parts:
        return F.lit("")
    return F.concat_ws(",", *parts)
