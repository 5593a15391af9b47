"""Time arithmetic on zone-free timestamps.

Call and sample times are TIMESTAMP_NTZ.  Several Spark functions
(``date_trunc``, ``date_format``, ``timestamp_diff``) interpret such values in
the session time zone, which moves times that fall into a daylight-saving gap.
The helpers here only use field extraction and interval addition, which are
zone-free, so results never depend on the session's zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-free timestamp."""
    ts = _col(c)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = days * 1440 + F.hour(ts).cast("long") * 60 + F.minute(ts).cast("long")
    seconds = F.extract(F.lit("SECOND"), ts)  # decimal with microseconds
    return minutes * 60 * MICROS_PER_SECOND + (seconds * MICROS_PER_SECOND).cast("long")


def epoch_seconds(c) -> Column:
    """Seconds (with fraction) since the epoch, as a double."""
    return epoch_micros(c).cast("double") / MICROS_PER_SECOND


def from_epoch_micros(c) -> Column:
    """Inverse of :func:`epoch_micros`."""
    micros = _col(c).cast("long")
    days = F.floor(micros / (86400 * MICROS_PER_SECOND)).cast("int")
    rest = micros - days.cast("long") * 86400 * MICROS_PER_SECOND
    secs = (rest.cast("decimal(20,0)") / MICROS_PER_SECOND).cast("decimal(18,6)")
    return (ntz_literal(EPOCH)
            + F.make_dt_interval(days, F.lit(0), F.lit(0), secs))


def hour_start(c) -> Column:
    """The clock hour holding a timestamp."""
    ts = _col(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.hour(ts), F.lit(0), F.lit(0))


def month_start(c) -> Column:
    """First day of the timestamp's month, as a date."""
    ts = _col(c)
    return F.make_date(F.year(ts), F.month(ts), F.lit(1))


def text_to_second(c) -> Column:
    """Render 'yyyy-MM-dd HH:mm:ss', dropping any fraction; NULL stays NULL.

    A plain cast to string is zone-free, unlike ``date_format``.
    """
    return F.substring(_col(c).cast("timestamp_ntz").cast("string"), 1, 19)


def whole_seconds_between(later, earlier) -> Column:
    """later - earlier in whole seconds, rounded down."""
    diff = epoch_micros(later) - epoch_micros(earlier)
    return F.floor(diff / F.lit(MICROS_PER_SECOND)).cast("long")


def parse_timestamp_text(c) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss[.fraction]' leniently; junk gives NULL."""
    text = F.trim(_col(c))
    shaped = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z")
    return F.when(shaped, text.try_cast("timestamp_ntz"))
