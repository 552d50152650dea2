"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The simulated card token: 'CARD_' + customer id, plus a suffix when the card
# rule fires; the token is the first 16 hex digits, upper case, of its MD5.
CARD_PREFIX = "CARD_"
CARD_FRAUD_SUFFIX = "_FRAUD_ATTEMPT"
CARD_TOKEN_DIGITS = 16
CARD_SCORE_THRESHOLD = 0.75

_EPOCH = _dt.datetime(1970, 1, 1)
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number, so ``NaN > 0.75`` is true."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast(T.DoubleType())).otherwise(c)


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp, with no time-zone shift."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast(T.TimestampNTZType()), col(ts))


def minutes_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional minutes from ``earlier`` to ``later`` (90 seconds give 1.5)."""
    return F.timestamp_diff("MICROSECOND", col(earlier), col(later)).cast("double") / float(
        MICROS_PER_MINUTE)


_FIRST_TIME = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def time_key(ts: str | Column) -> Column:
    """The surrogate key of a timestamp from the year 1 on: the microseconds from there, plus 1.

    Keys are positive, distinct and in time order, and every load gives a timestamp the same key, so
    neither writing nor reading the fact needs a join with the time dimension.
    """
    return F.timestamp_diff("MICROSECOND", F.expr(_FIRST_TIME), col(ts)) + F.lit(1)


def key_time(key: str | Column) -> Column:
    """The timestamp that a ``time_key`` stands for."""
    return F.expr(_FIRST_TIME) + F.expr("INTERVAL '0.000001' SECOND") * (col(key) - F.lit(1))


def shift_days(ts: str | Column, days: str | Column) -> Column:
    """Adds whole days on the zoneless clock; the result stays ``timestamp_ntz``."""
    return col(ts) + F.make_dt_interval(days=col(days))


def iso_weekday(ts: str | Column) -> Column:
    """Monday 1 to Sunday 7 (Spark's ``dayofweek`` starts on Sunday)."""
    return (F.weekday(col(ts)) + 1).cast(T.IntegerType())


def is_weekend(iso_day: str | Column) -> Column:
    return col(iso_day).isin(6, 7)


def id_is_even(ident: str | Column) -> Column:
    """Parity of an id; a text id that is not an integer uses its last hex digit.

    A last character that is not a hex digit makes the job fail rather than
    silently counting as 0.
    """
    c = col(ident)
    as_long = c.cast("string").try_cast(T.LongType())
    last = F.lower(F.substring(c.cast("string"), -1, 1))
    hex_digit = F.when(last.rlike("^[0-9a-f]$"), F.conv(last, 16, 10).cast(T.LongType()))
    parity_source = F.coalesce(
        as_long,
        hex_digit,
        F.raise_error(F.concat(F.lit("id has no integer or hex parity: "), c.cast("string")))
        .cast(T.LongType()),
    )
    return F.when(c.isNull(), F.lit(None).cast(T.BooleanType())).otherwise(
        F.pmod(parity_source, F.lit(2)) == 0)


def md5_token(text: str | Column) -> Column:
    """First 16 hex digits of the MD5 of the UTF-8 text, in upper case."""
    return F.upper(F.substring(F.md5(col(text)), 1, CARD_TOKEN_DIGITS))


def card_token(customer_id: str | Column, score: str | Column, transaction_id: str | Column,
               threshold: float = CARD_SCORE_THRESHOLD) -> Column:
    """The simulated card token of a transaction.

    The suffix is added when the score is strictly above the threshold and the
    id is even; NaN or NULL scores never add it. A NULL customer gives NULL.
    """
    s = nan_to_null(score)
    fires = (s > F.lit(threshold)) & id_is_even(transaction_id)
    suffix = F.when(fires, F.lit(CARD_FRAUD_SUFFIX)).otherwise(F.lit(""))
    return md5_token(F.concat(F.lit(CARD_PREFIX), col(customer_id).cast("string"), suffix))


def plain_card_token(customer_id: str | Column) -> Column:
    return md5_token(F.concat(F.lit(CARD_PREFIX), col(customer_id).cast("string")))


def round_money(x: str | Column, name: str = "monto") -> Column:
    """Half away from zero to ``decimal(12,2)``; overflow fails the job."""
    return _checked_decimal(x, 12, 2, name)


def round_score(x: str | Column) -> Column:
    return _checked_decimal(x, 6, 4, "anomaly_score")


def _checked_decimal(x: str | Column, precision: int, scale: int, name: str) -> Column:
    """Converts a number once; only where nothing comes out is it asked whether it was too large."""
    c, typed = col(x), T.DecimalType(precision, scale)
    too_large = F.raise_error(F.concat(F.lit(f"{name} overflows decimal({precision},{scale}): "),
                                       c.cast("string"))).cast(typed)
    return F.coalesce(c.try_cast(typed),
                      F.when(c.cast(T.DecimalType(38, scale)).isNotNull(), too_large))


def exact_percentage(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to hundredths, exactly.

    Integer arithmetic avoids the double rounding of a decimal division: the
    hundredths are ``(20000 * part + whole) div (2 * whole)`` for non-negative
    counts. NULL when ``whole`` is 0.
    """
    p = col(part).cast(T.LongType())
    w = col(whole).cast(T.LongType())
    hundredths = F.when(w > 0, exact_floor_div(p * 20000 + w, w * 2))
    return (hundredths.cast(T.DecimalType(20, 0)) / F.lit(100)).cast(T.DecimalType(5, 2))


def exact_floor_div(a: Column, b: Column) -> Column:
    """Floor division of integers with no floating-point step (``b`` > 0)."""
    exact_multiple = (a - F.pmod(a, b)).cast(T.DecimalType(38, 0))
    return (exact_multiple / b.cast(T.DecimalType(38, 0))).cast(T.LongType())


def float_percentage(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` as an unrounded double, NULL when ``whole`` is 0."""
    return F.try_divide(col(part).cast("double"), col(whole).cast("double")) * 100.0


def fraud_loss(amount: str | Column, fraud_flag: str | Column) -> Column:
    """Amount of a confirmed-fraud row, NULL otherwise (for ``sum`` aggregates)."""
    return F.when(col(fraud_flag) == 1, col(amount))


def format_money(x: str | Column) -> Column:
    """'$' + comma-grouped amount with exactly 2 decimals ('$-12.50' when negative)."""
    return F.concat(F.lit("$"), F.format_number(col(x).cast(T.DecimalType(38, 2)), 2))


def format_count(x: str | Column) -> Column:
    """Comma-grouped integer ('15,000')."""
    return F.format_number(col(x).cast(T.DecimalType(38, 0)), 0)


def format_score(x: str | Column) -> Column:
    """Exactly 4 decimals, or 'nan' when missing."""
    return F.when(col(x).isNull(), "nan").otherwise(
        F.format_string("%.4f", col(x).cast("double")))
