"""Typing raw element text into readings, and the weather derivations.

A payload element is kept as text until it is typed, so one bad element only
nulls itself. Typing is per element: text that reads as a decimal number
becomes a double; anything else (junk such as "x", "n/a", "-", "", NaN or an
infinity) becomes NULL. A weather code is that number when it has no fraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourlake import config

# Letters the double parser accepts outside decimal notation: hexadecimal
# floats (x, p), type suffixes (d, f) and the words NaN, Infinity and inf.
# Text holding any of them is not a decimal number.
NON_DECIMAL_LETTERS = "xXpPdDfFaAnNiItTyY"

# Digit masks of a calendar time written YYYY-MM-DDTHH:MM, optionally with :SS.
TIME_MASKS = ("9999-99-99T99:99", "9999-99-99T99:99:99")


def decimal_value(text: Column) -> Column:
    """Decimal text to a double (infinite when the exponent overflows), else NULL.

    The native cast reads decimal notation with surrounding blanks; text with
    letters other than an exponent marker is rejected first.
    """
    decimal_only = F.length(F.translate(text, NON_DECIMAL_LETTERS, "")) == F.length(text)
    return F.when(decimal_only, text.try_cast("double"))


def finite(value: Column) -> Column:
    """The value when it is a finite double, else NULL."""
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def whole(value: Column) -> Column:
    """A finite double with no fraction as a long, else NULL."""
    return F.when(value == F.floor(value), value.try_cast("long"))


def read_measure(text: Column) -> Column:
    """Decimal text to a finite double, else NULL.

    For typing many columns, prefer applying decimal_value in one projection
    and finite in the next, so each text is read once.
    """
    return finite(decimal_value(text))


def read_code(text: Column) -> Column:
    """Decimal text with no fraction to a long, else NULL."""
    return whole(read_measure(text))


def _well_formed(text: Column) -> Column:
    return F.translate(text, "0123456789", "9999999999").isin(*TIME_MASKS)


def is_valid_time(text: Column) -> Column:
    """True for a calendar time written YYYY-MM-DDTHH:MM or YYYY-MM-DDTHH:MM:SS."""
    return (text.isNotNull() & _well_formed(text)
            & text.try_cast("timestamp_ntz").isNotNull())


def parse_local_time(text: Column) -> Column:
    """Time text as a timestamp labelled UTC without any shift; NULL if invalid.

    Times in payloads are local wall-clock times with no offset. They are kept
    as they are and labelled UTC (jobs pin the session time zone to UTC), so
    date and hour stay local.
    """
    return F.when(_well_formed(text), text.try_cast("timestamp"))


def local_date(text: Column) -> Column:
    """Calendar date of a valid time text."""
    return F.to_date(F.substring(text, 1, 10))


def local_hour(text: Column) -> Column:
    """Hour of day of a valid time text."""
    return F.substring(text, 12, 2).try_cast("long")


def heat_index(temp: Column, humidity: Column) -> Column:
    """Heat index in °C.

    When T >= 27 and R >= 40 the regression is summed term by term in the
    stated order and rounded half to even to one place; otherwise, including a
    NULL humidity, the result is the temperature itself, unrounded.
    """
    c = config.HEAT_INDEX_COEFFICIENTS
    t, r = temp, humidity
    terms = [
        F.lit(c[0]),
        F.lit(c[1]) * t,
        F.lit(c[2]) * r,
        F.lit(c[3]) * t * r,
        F.lit(c[4]) * t * t,
        F.lit(c[5]) * r * r,
        F.lit(c[6]) * t * t * r,
        F.lit(c[7]) * t * r * r,
        F.lit(c[8]) * t * t * r * r,
    ]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    rounded = F.rint(total * F.lit(10.0)) / F.lit(10.0)
    applies = (t >= F.lit(config.HEAT_INDEX_MIN_TEMP)) & (r >= F.lit(config.HEAT_INDEX_MIN_HUMIDITY))
    return F.when(applies, rounded).otherwise(t)


def severe_flag(code: Column) -> Column:
    """True for codes in the closed severe range; a NULL code is not severe."""
    return F.coalesce(code.between(config.SEVERE_CODE_MIN, config.SEVERE_CODE_MAX), F.lit(False))
