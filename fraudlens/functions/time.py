"""Calendar and elapsed-time functions on timestamp_ntz columns, free of the session zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

EPOCH = "1970-01-01 00:00:00"


MICROS_PER_DAY = 24 * 3_600 * 1_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp.

    Built from calendar parts, which read a timestamp_ntz as stored, so the result
    does not depend on the session time zone (timestamp differences on
    timestamp_ntz go through it).
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (days * F.lit(MICROS_PER_DAY) + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(ts).cast("bigint") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("bigint"))


def hour_of_day(ts: Column) -> Column:
    """Hour 0 to 23 as stored."""
    return F.hour(ts)


def day_of_week(ts: Column) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """(end - start) in seconds, keeping microsecond fractions; null when either is null."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def time_since_signup(signup: Column, purchase: Column) -> Column:
    """Seconds from signup to purchase, floored at zero; nulls propagate."""
    d = seconds_between(signup, purchase)
    return F.when(d < 0, F.lit(0.0)).otherwise(d)


def from_epoch_micros(micros: Column) -> Column:
    """Zone-less timestamp for microseconds since 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", micros, F.lit(EPOCH).cast("timestamp_ntz"))


def floor_to(ts: Column, width_micros: int) -> Column:
    """Start of the aligned interval of `width_micros` holding `ts`, as timestamp_ntz."""
    m = epoch_micros(ts)
    return from_epoch_micros(F.floor(m / F.lit(width_micros)) * F.lit(width_micros))
