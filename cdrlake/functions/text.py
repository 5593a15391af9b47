"""Text clean-up of categorical values and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_category(c) -> Column:
    """Trim and lower-case a categorical value ('  Voice ' -> 'voice')."""
    return F.lower(F.trim(_col(c)))


def norm_or_unknown(c) -> Column:
    """Normalised category, 'unknown' for NULL."""
    return F.coalesce(norm_category(c), F.lit("unknown"))


def phone_e164(c) -> Column:
    """Bring a phone number to E.164 form, or NULL when it cannot be read.

    Spaces, '-', '.', '(' and ')' are removed.  Then '+' with 8 to 15 digits is
    kept, 10 digits become '+1' + digits (North American national form), 11
    digits starting with '1' get a '+', and anything else is NULL.
    """
    raw = F.regexp_replace(_col(c), r"[ \-.()]", "")
    return (F.when(raw.rlike(r"^\+[0-9]{8,15}\z"), raw)
            .when(raw.rlike(r"^[0-9]{10}\z"), F.concat(F.lit("+1"), raw))
            .when(raw.rlike(r"^1[0-9]{10}\z"), F.concat(F.lit("+"), raw)))
