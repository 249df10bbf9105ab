"""Column expressions shared by the batch and streaming operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ALERT_TYPE = "failed_payment"
ALERT_PREFIX = "Payment failed: "

# An ISO-8601 date and time: seconds and fraction optional, then `Z`, a ±HH:MM offset or nothing.
ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"


def is_failed_payment(event_type: Column, status: Column) -> Column:
    """True for a payment whose status is exactly 'failed'; a missing status is not a failure."""
    return F.coalesce((event_type == F.lit("payment")) & (status == F.lit("failed")), F.lit(False))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, or 0.0 unless the denominator is positive."""
    return F.when(denominator > 0, numerator.cast("double") / denominator).otherwise(F.lit(0.0))


def whole_units(amount: Column) -> Column:
    """A money amount rounded to whole units, halves away from zero, as DECIMAL(10,0).

    Values that do not fit ten digits become null instead of failing the job.
    """
    return F.round(amount, 0).try_cast("decimal(10,0)")


def shortest_double_text(value: Column) -> Column:
    """The shortest decimal text that reads back as the same double, always with a fraction digit.

    Spark renders doubles of 1e7 and more (or below 1e-3) with an exponent; the point is then
    moved by that many digits, so that 1e7 reads `10000000.0`. Its text may also have a 17th
    digit where 16 read back as the same double; then the 16 are taken.
    """
    given, shorter = value.cast("string"), F.format_string("%.15E", value)
    long = F.length(F.regexp_replace(given, r"^-?[0.]*|E.*|\.", "")) > 16
    text = F.when(long & (shorter.try_cast("double") == value), shorter).otherwise(given)
    part = lambda k: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E\+?(-?\d+)\z", k)
    digits = F.concat(part(2), F.regexp_replace(part(3), r"0+\z", ""))
    power = part(4).try_cast("int")
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0"))
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(power.isNull(), text).otherwise(F.concat(part(1), F.when(power < 0, small).otherwise(large)))


def alert_message(amount: Column) -> Column:
    """`Payment failed: <amount>`, with `0` when the amount is null."""
    return F.concat(F.lit(ALERT_PREFIX), F.coalesce(shortest_double_text(amount), F.lit("0")))


def parse_instant(text: Column) -> Column:
    """Parse ISO-8601 text to an instant; a time without an offset is UTC; anything else is null.

    The shape is checked first because Spark's own parser accepts partial values such as
    `2026`. It also rejects offsets beyond 18 hours, so the local time is read as UTC and
    the offset is taken off it.
    """
    local = F.regexp_replace(text, r"(Z|[+-]\d{2}:\d{2})?\z", "")
    with_seconds = F.when(local.rlike(r"T\d{2}:\d{2}\z"), F.concat(local, F.lit(":00"))).otherwise(local)
    offset = F.regexp_extract(text, r"([+-])(\d{2}):(\d{2})\z", 0)
    minutes = F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 5, 2).try_cast("int")
    east = F.coalesce(F.when(offset.startswith("-"), -minutes).otherwise(minutes), F.lit(0))
    instant = F.timestamp_add("MINUTE", -east, F.concat(with_seconds, F.lit("Z")).try_cast("timestamp"))
    return F.when(text.rlike(ISO_INSTANT), instant)


def format_instant(ts: Column) -> Column:
    """ISO-8601 text with microseconds and an offset (the session time zone's, `Z` under UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def day_parts(ts: Column) -> list[Column]:
    """Zero-padded (year, month, day) text of the calendar date, for daily directories."""
    return [
        F.date_format(ts, "yyyy").alias("year"),
        F.date_format(ts, "MM").alias("month"),
        F.date_format(ts, "dd").alias("day"),
    ]


def uuid_digits(text: Column) -> Column:
    """The 32 lower-case hex digits of a UUID text, or null when it is none.

    Hyphens may stand anywhere, and `urn:`, `uuid:` and outer braces are passed over.
    """
    bare = F.replace(F.replace(text, F.lit("urn:"), F.lit("")), F.lit("uuid:"), F.lit(""))
    bare = F.lower(F.replace(F.regexp_replace(bare, r"^[{}]+|[{}]+\z", ""), F.lit("-"), F.lit("")))
    return F.when(bare.rlike(r"^[0-9a-f]{32}\z"), bare)


def hex_of_digits(digits: Column) -> Column:
    """The value of a text of decimal digits as 32 hex digits; null from 2^128 on and for other texts.

    Nine digits at a time are added to four parts of 32 bits, as no numeric type holds 128.
    """
    part, nine = 2**32, 10**9
    number = F.regexp_replace(digits, r"^0+(?=.)", "")
    padded = F.lpad(number, 45, "0")
    chunks = F.transform(F.sequence(F.lit(0), F.lit(4)), lambda k: F.substring(padded, k * 9 + 1, F.lit(9)).try_cast("bigint"))

    def add(parts: Column, chunk: Column) -> Column:
        """`parts` times 10^9 plus `chunk`, lowest part first; the fifth counts what overflows."""
        sums, carry = [], chunk
        for k in range(4):
            total = parts[k] * nine + carry
            sums.append(total % part)
            carry = F.shiftright(total, 32)
        return F.array(*sums, parts[4] + carry)

    parts = F.aggregate(chunks, F.array(*[F.lit(0).cast("bigint")] * 5), add)
    text = F.concat(*(F.lpad(F.hex(parts[k]), 8, "0") for k in (3, 2, 1, 0)))
    return F.when(digits.rlike(r"^[0-9]+\z") & (F.length(number) <= 39) & (parts[4] == 0), F.lower(text))


def canonical_uuid(digits: Column) -> Column:
    """The hyphenated 8-4-4-4-12 form of 32 hex digits."""
    return F.regexp_replace(digits, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def source_uuid(key: Column, namespace: str = "subscriber-activity") -> Column:
    """A stable version-5-shaped UUID derived from a source key, so reruns give the same id.

    The 128 bits come from SHA-256 of the namespace and the key; version and variant nibbles
    are set so the text is a well-formed UUID.
    """
    digest = F.sha2(F.concat(F.lit(namespace + ":"), key.cast("string")), 256)
    hex32 = F.substring(digest, 1, 32)
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.concat(F.lit("5"), F.substring(hex32, 14, 3)),
        F.concat(
            F.substring(F.lit("89ab"), (F.conv(F.substring(hex32, 17, 1), 16, 10).cast("int") % 4) + 1, 1),
            F.substring(hex32, 18, 3),
        ),
        F.substring(hex32, 21, 12),
    )
