"""Strict conversions from text to numbers, times and addresses.

Each returns null instead of failing when the text does not have the
expected form, so a malformed record can be set aside rather than stopping
a job that runs with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.text import _col

MOST_MILLIS = (2 ** 63 - 1) // 1000
INT_PATTERN = r"^[+-]?[0-9]+\z"
SIGNED_DIGITS_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
IPV4_PATTERN = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"
COMPACT_TIME_PATTERN = r"^([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-5][0-9])([0-9]{3})\z"
TEXT_TIME_PATTERN = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])"
                     r"(\.[0-9]{1,9})?\z")


def strict_int(c: Column | str, pattern: str = INT_PATTERN) -> Column:
    """Decimal text with an optional sign as a 32-bit integer, else null."""
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast("int"))


def strict_long(c: Column | str) -> Column:
    """Decimal text with an optional sign as a 64-bit integer, else null."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))


def decimal_number(c: Column | str) -> Column:
    """Plain or scientific decimal notation as a double, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def ipv4_number(c: Column | str) -> Column:
    """Dotted IPv4 text as its unsigned 32-bit value in a bigint.

    Valid only as four decimal octets 0-255 joined by dots; anything else
    (octet 256, three or five octets, empty) gives null.
    """
    c = _col(c)
    pieces = F.split(c, r"\.", -1)
    octets = [F.get(pieces, i).try_cast("bigint") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(c.rlike(IPV4_PATTERN) & in_range, value)


def compact_utc_timestamp(c: Column | str) -> Column:
    """``yyyyMMddHHmmssSSS`` text read in UTC, null for any other form."""
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, COMPACT_TIME_PATTERN, i).try_cast("int")

    seconds = (part(6) + part(7) / F.lit(1000)).cast("decimal(8,6)")
    ts = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), seconds, F.lit("UTC"))
    return F.when(c.rlike(COMPACT_TIME_PATTERN), ts)


def text_utc_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with an optional fraction, read in UTC, else null."""
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, TEXT_TIME_PATTERN, i)

    fraction = F.when(part(7) == "", F.lit("0")).otherwise(F.concat(F.lit("0"), part(7)))
    seconds = (part(6).try_cast("int") + fraction.try_cast("decimal(10,9)")).cast("decimal(8,6)")
    ts = F.try_make_timestamp(part(1).try_cast("int"), part(2).try_cast("int"),
                              part(3).try_cast("int"), part(4).try_cast("int"),
                              part(5).try_cast("int"), seconds, F.lit("UTC"))
    return F.when(c.rlike(TEXT_TIME_PATTERN), ts)


def millis_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds as a timestamp (an instant, independent of zone).

    Null where the value lies beyond what a timestamp in microseconds can hold.
    """
    c = _col(c)
    return F.when(c.between(-MOST_MILLIS, MOST_MILLIS), F.timestamp_millis(c))


def utc_date(c: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def mean_half_up(c: Column | str, places: int = 2) -> Column:
    """Aggregate: the mean rounded half up at ``places`` decimals, exactly.

    Values are summed as decimals (each double taken at its shortest decimal
    form, as written in the source text), so a mean that is exactly halfway,
    such as 75.225, rounds up however the binary sum would have landed.
    When some value does not fit the decimal type the double mean is used.
    """
    value = _col(c)
    exact = value.try_cast("decimal(28,10)")
    unfit = F.count_if(value.isNotNull() & exact.isNull())
    return F.when(unfit == 0, F.round(F.avg(exact), places).cast("double")) \
        .otherwise(F.round(F.avg(value), places))
