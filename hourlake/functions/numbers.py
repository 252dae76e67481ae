"""Exact decimal arithmetic on readings, as native column expressions.

Readings arrive as decimal text with a few places. Means and deviations of
such values often land exactly on a rounding tie, where binary floating point
rounds either way depending on summation order. These helpers keep the exact
value instead: a reading becomes an integer count of millionths, sums and
counts stay integers, and a quotient is rounded with integer arithmetic. The
result is the decimal the rules ask for, independent of partitioning or the
order in which partial aggregates are merged.

A reading with more places, or too large for that, can't be counted in
millionths. Such readings are added up as decimals with twelve places beside the
integer sum, so the group stays exact. Only a group with a reading that doesn't fit
there either is computed in doubles, so no value is dropped and none stops a job.

The rounding helpers take column names: their inputs are referenced several
times, so callers first bind numerator and denominator to columns of their
own and each is computed once per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

MICROS_PER_UNIT = 1_000_000
_MICRO_DIGITS = 6
EXACT_BELOW = 1e6

# Readings beyond millionths, and totals that hold any. A total times a count of up to
# ten digits still fits in a decimal.
_WIDE = "decimal(24,12)"
_WIDE_TOTAL = "decimal(26,12)"


def micros(value: Column) -> Column:
    """A reading as an integer number of millionths; NULL stays NULL."""
    return F.rint(value * F.lit(float(MICROS_PER_UNIT))).try_cast("long")


def is_exact(value: Column) -> Column:
    """True when the reading is a whole number of millionths of modest size."""
    return (F.abs(value) < F.lit(EXACT_BELOW)) & (F.rint(value * F.lit(float(MICROS_PER_UNIT))) / F.lit(float(MICROS_PER_UNIT)) == value)


def as_decimal(value: Column) -> Column:
    """The reading as a decimal, as it was written; NULL if that doesn't fit."""
    wide = value.try_cast(_WIDE)
    return F.when(wide.cast("double") == value, wide)


def total_aggregates(name: str, alias: str, group: WindowSpec | None = None) -> list[Column]:
    """Sum in millionths, count, the sum of finer and larger readings as decimals, and the
    sum in doubles if those can't be used; with ``group``, for every row that of its window."""
    def of(aggregate: Column) -> Column:
        return aggregate if group is None else aggregate.over(group)

    value = F.col(name)
    exact = is_exact(value)
    total = of(F.try_sum(F.when(exact, micros(value))))
    other = F.when(~exact, as_decimal(value))
    lost = of(F.count_if(~exact & as_decimal(value).isNull())) > 0
    return [total.alias(f"_{alias}_sum"), of(F.count(value)).alias(f"_{alias}_n"), of(F.try_sum(other)).alias(f"_{alias}_wide"),
            F.when(lost | (total.isNull() & (of(F.count_if(exact)) > 0)), of(F.sum(value))).alias(f"_{alias}_double")]


def plain_total(alias: str) -> Column:
    """A group's total in millionths as a decimal."""
    return (F.col(f"_{alias}_sum").cast("decimal(19,0)") * F.lit(Decimal("0.000001"))).try_cast(_WIDE_TOTAL)


def wide_total(alias: str) -> Column:
    """A group's exact total as a decimal, if it holds readings beyond millionths."""
    return (F.col(f"_{alias}_wide") + F.coalesce(plain_total(alias), F.lit(Decimal(0)))).try_cast(_WIDE_TOTAL)


def rounded_wide(num: Column, den: Column, digits: int, half_even: bool = False) -> Column:
    """`num` / `den` for a decimal and a count above 0, rounded once: ties go away from zero, or to even."""
    unit = den.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-digits))
    q = F.call_function("div", F.abs(num), unit)
    rest = F.abs(num) % unit
    above, tie = rest > unit - rest, rest == unit - rest
    up = above | (tie & (F.pmod(q, F.lit(2)) == 1)) if half_even else above | tie
    return F.when(den > 0, F.signum(num.cast("double")) * (q + F.when(up, 1).otherwise(0)) / F.lit(float(10 ** digits)) + F.lit(0.0))


def _scale(digits: int) -> int:
    if not 0 <= digits <= _MICRO_DIGITS:
        raise ValueError(f"digits must lie in 0..{_MICRO_DIGITS}")
    return 10 ** (_MICRO_DIGITS - digits)


def rounded_ratio(num: str, den: str, half_even: bool) -> Column:
    """`num` / `den` rounded to an integer, for long columns with den > 0.

    Floor quotient and remainder are exact (pmod and integer division); the
    remainder then decides the rounding: ties go to even, or away from zero.
    """
    r = F.expr(f"pmod(`{num}`, `{den}`)")
    q = F.expr(f"(`{num}` - pmod(`{num}`, `{den}`)) div `{den}`")
    twice = r * 2
    den_c = F.col(den)
    if half_even:
        up = (twice > den_c) | ((twice == den_c) & (F.pmod(q, F.lit(2)) == 1))
    else:
        up = (twice > den_c) | ((twice == den_c) & (F.col(num) >= 0))
    return q + F.when(up, F.lit(1)).otherwise(F.lit(0))


def with_rounded_many(df: DataFrame, specs, half_even: bool = False) -> DataFrame:
    """Add rounded columns for (out, num, den_count, digits) specs.

    Each ``out`` is num / (den_count * 10**6) rounded to ``digits`` places,
    with ``num`` in millionths: with den_count 1 this rounds a single value,
    with a group's sum and count the exact mean. A zero or NULL count gives
    NULL. All numerators and denominators are bound in one projection and all
    outputs computed in the next.
    """
    specs = list(specs)
    bound = df.withColumns({
        **{f"__{out}_num": num for out, num, _, _ in specs},
        **{f"__{out}_den": den.cast("long") * F.lit(_scale(digits)) for out, _, den, digits in specs},
    })
    outputs = {}
    for out, _, _, digits in specs:
        n, d = f"__{out}_num", f"__{out}_den"
        value = rounded_ratio(n, d, half_even).cast("double") / F.lit(float(10 ** digits))
        outputs[out] = F.when(F.col(d) > 0, value)
    helpers = [c for out, _, _, _ in specs for c in (f"__{out}_num", f"__{out}_den")]
    return bound.withColumns(outputs).drop(*helpers)


def with_rounded(df: DataFrame, out: str, num: Column, den_count: Column, digits: int,
                 half_even: bool = False) -> DataFrame:
    """Add one rounded column; see with_rounded_many."""
    return with_rounded_many(df, [(out, num, den_count, digits)], half_even)


def with_deviation(df: DataFrame, out: str, name: str, alias: str, digits: int = 2) -> DataFrame:
    """Add ``out``: the reading ``name`` minus the mean of its group, rounded half to even.

    The group's total_aggregates are columns of ``df``. (value * n - total) / n is rounded once,
    in integer millionths or decimals; NULL when the value is NULL.
    """
    value, n, double = F.col(name), F.col(f"_{alias}_n"), F.col(f"_{alias}_double")
    num = F.when(double.isNull() & F.col(f"_{alias}_wide").isNull(),
                 F.try_subtract(F.try_multiply(micros(value), n), F.col(f"_{alias}_sum")))
    rounded = with_rounded(df, out, num, n, digits, half_even=True)
    wide = rounded_wide(as_decimal(value) * n.cast("decimal(10,0)") - wide_total(alias), n, digits, half_even=True)
    total = F.coalesce(double, F.col(f"_{alias}_sum") / F.lit(float(MICROS_PER_UNIT)))
    rough = F.rint((value - total / n) * F.lit(float(10 ** digits))) / F.lit(float(10 ** digits))
    return rounded.withColumn(out, F.coalesce(F.col(out), F.when(double.isNull(), wide), rough) + F.lit(0.0))
