"""Column functions between the logical form of a row and its Avro wire form.

Every function here is a pure JVM-side expression (no Python UDF), null in gives null
out, and none depends on the session time zone: zone-less timestamps are taken apart
into calendar fields, which Spark never shifts for ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000
_MS_PER_HOUR = 3_600_000
_MS_PER_MINUTE = 60_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_to_epoch_day(c: Column | str) -> Column:
    """Days since 1970-01-01 as int, negative before it (1969-12-31 -> -1)."""
    return F.unix_date(_col(c).cast("date"))


def epoch_day_to_date(c: Column | str) -> Column:
    """Inverse of :func:`date_to_epoch_day`."""
    return F.date_from_unix_date(_col(c).cast("int"))


def _millis_of_second(x: Column) -> Column:
    # extract(SECOND) of a timestamp_ntz is decimal(8,6) seconds with the fraction
    return F.floor(F.extract(F.lit("SECOND"), x) * 1000).cast("long")


def timestamp_to_epoch_millis(c: Column | str) -> Column:
    """Epoch milliseconds of a zone-less timestamp read as UTC, floored.

    ``2024-01-01 00:00:07.179575`` gives ``1704067207179`` and
    ``1969-12-31 23:59:59.9995`` gives ``-1``.  Built from calendar fields so that a
    wall-clock value inside a daylight-saving gap of the session zone is not moved.
    """
    x = _col(c).cast("timestamp_ntz")
    return (
        F.unix_date(x.cast("date")).cast("long") * F.lit(_MS_PER_DAY)
        + F.hour(x).cast("long") * F.lit(_MS_PER_HOUR)
        + F.minute(x).cast("long") * F.lit(_MS_PER_MINUTE)
        + _millis_of_second(x)
    )


def epoch_millis_to_timestamp(c: Column | str) -> Column:
    """Zone-less timestamp of an epoch-milliseconds value (inverse of the above)."""
    ms = _col(c).cast("long")
    day = F.date_from_unix_date(F.floor(ms / F.lit(_MS_PER_DAY)).cast("int"))
    ms_of_day = F.pmod(ms, F.lit(_MS_PER_DAY))
    seconds = (F.pmod(ms_of_day, F.lit(_MS_PER_MINUTE)) / F.lit(1000)).cast("decimal(8,6)")
    return F.when(
        ms.isNotNull(),
        F.make_timestamp_ntz(
            F.year(day),
            F.month(day),
            F.dayofmonth(day),
            (ms_of_day / F.lit(_MS_PER_HOUR)).cast("int"),
            (F.pmod(ms_of_day, F.lit(_MS_PER_HOUR)) / F.lit(_MS_PER_MINUTE)).cast("int"),
            seconds,
        ),
    )


def floor_to_millis(c: Column | str) -> Column:
    """A zone-less timestamp truncated toward the past to whole milliseconds.

    The microseconds past the last whole millisecond are subtracted as a day-time
    interval; arithmetic on ``timestamp_ntz`` involves no time zone.
    """
    x = _col(c).cast("timestamp_ntz")
    past_milli = F.pmod((F.extract(F.lit("SECOND"), x) * 1_000_000).cast("long"), F.lit(1000))
    return x - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (past_milli / F.lit(1_000_000)).cast("decimal(18,6)"))


def epoch_micros(c: Column | str) -> Column:
    """Epoch microseconds of a zone-less timestamp read as UTC (exact, zone-proof)."""
    x = _col(c).cast("timestamp_ntz")
    micros_of_second = (F.extract(F.lit("SECOND"), x) * 1_000_000).cast("long")
    return (
        F.unix_date(x.cast("date")).cast("long") * F.lit(_MS_PER_DAY * 1000)
        + F.hour(x).cast("long") * F.lit(_MS_PER_HOUR * 1000)
        + F.minute(x).cast("long") * F.lit(_MS_PER_MINUTE * 1000)
        + micros_of_second
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in (fractional) seconds for zone-less timestamps."""
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / F.lit(1e6)


def smallint_to_int(c: Column | str) -> Column:
    """Widen a 16-bit integer to 32 bits (Avro has no short)."""
    return _col(c).cast("int")


def decimal_to_double(c: Column | str) -> Column:
    """Nearest double of a fixed-point decimal; precision loss is silent."""
    return _col(c).cast("double")
