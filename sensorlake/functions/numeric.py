"""Rounding that matches half-to-even decimal rounding, and exact rounded means.

``round(x, dp)`` in Spark rounds half up, and ``bround`` on a double sees the binary
value, so neither matches rounding of the decimal a reading was written as. Scaling,
rounding to even and unscaling does. Means are computed from integer units (hundredths
by default), so the sum is exact and the final rounding sees the true ratio: the same
answer on every partitioning, in any summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null; other values, null included, pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(col: Column | str, dp: int) -> Column:
    """Round a double half to even at ``dp`` decimals (pandas/NumPy rounding)."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** dp)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element ``transform``), so a
    result used several times is not recomputed in each place."""
    return F.transform(F.array(value), body)[0]


def ratio_half_even(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even to a whole number, in exact integer arithmetic.

    Both sides are whole numbers (bigint); ``den`` > 0. Null when ``den`` is 0 or null.
    """
    def decide(p):
        n, d = p["n"], p["d"]
        r = F.pmod(n, d)
        whole = n - r
        q = F.call_function("div", whole, d)
        twice = r * 2
        odd = F.pmod(whole, d * 2) == d
        up = (twice > d) | ((twice == d) & odd)
        return q + F.when(up, 1).otherwise(0)

    return F.when(den > 0, _let(F.struct(num.alias("n"), den.alias("d")), decide))


def exact_mean(col: Column | str, dp: int = 2, unit_dp: int = 2) -> Column:
    """Aggregate: the mean of non-null values, rounded half to even at ``dp`` decimals.

    Values are first taken as integer multiples of ``10**-unit_dp`` (readings carry at
    most two decimals), summed exactly as bigint, and the ratio is rounded with integer
    arithmetic, so ties are decided by the true mean, not by floating-point noise.
    """
    c = F.col(col) if isinstance(col, str) else col
    if dp > unit_dp:
        raise ValueError("dp must not exceed unit_dp")
    units = F.rint(c.cast("double") * F.lit(float(10 ** unit_dp))).cast("long")
    total = F.sum(units)
    n = F.count(c)
    shrink = 10 ** (unit_dp - dp)
    return (ratio_half_even(total, n * F.lit(shrink)) / F.lit(float(10 ** dp))).cast("double")


def exact_std(col: Column | str, dp: int = 2, unit_dp: int = 2) -> Column:
    """Aggregate: the sample standard deviation rounded half to even at ``dp`` decimals,
    decided exactly; null for fewer than two values.

    With values as integer units u, the variance is (n·Σu² − (Σu)²) / (n·(n − 1)), a
    ratio of exact integers. The rounded root is found from a floating-point estimate and
    then settled by integer comparisons, so a deviation close to a rounding boundary
    rounds the same way on every engine and partitioning. The sums stay bigint, so the
    aggregate keeps fixed-width hash buffers; squares are summed in two parts, which hold
    trillions of readings. The settling runs once per group on 38-digit decimals.
    """
    sums = partial_sums(col, unit_dp)
    return std_of_sums(*(F.sum(x) for x in sums), dp=dp, unit_dp=unit_dp)


#: Squares are summed in two parts, so that the sums stay bigint.
_SQUARE_PART = 1_000_000


def partial_sums(col: Column | str, unit_dp: int = 2) -> tuple[Column, Column, Column, Column]:
    """Per value: 1, its integer units, and its square in two parts. Their sums over any rows can be
    stored, and added up for larger groups; ``mean_of_sums`` and ``std_of_sums`` read them."""
    c = F.col(col) if isinstance(col, str) else col
    units = F.rint(c.cast("double") * F.lit(float(10 ** unit_dp))).cast("long")
    square, part = units * units, F.lit(_SQUARE_PART)
    return c.isNotNull().cast("long"), units, F.call_function("div", square, part), square % part


def mean_of_sums(count: Column, units: Column, dp: int = 2, unit_dp: int = 2) -> Column:
    """The mean that ``exact_mean`` gives, from stored sums."""
    return (ratio_half_even(units, count * F.lit(10 ** (unit_dp - dp))) / F.lit(float(10 ** dp))).cast("double")


def std_of_sums(count: Column, units: Column, high: Column, low: Column, dp: int = 2, unit_dp: int = 2) -> Column:
    """The deviation that ``exact_std`` gives, from stored sums."""
    dec = "decimal(38,0)"
    n, s1 = count.cast(dec), units.cast(dec)
    s2 = (high.cast(dec) * F.lit(_SQUARE_PART) + low).cast(dec)
    scale = 10 ** (unit_dp - dp)
    parts = F.struct((n * s2 - s1 * s1).cast(dec).alias("num"),
                     (n * (n - F.lit(1)) * F.lit(scale * scale)).cast(dec).alias("den"))

    def settle(p):
        num, den = p["num"], p["den"]
        est = F.floor(F.sqrt(num.cast("double") / den.cast("double"))).cast(dec)

        def root(e):
            fix = (F.when((e + 1) * (e + 1) * den <= num, F.lit(1))
                   .when(e * e * den > num, F.lit(-1)).otherwise(F.lit(0)))
            return (e + fix).cast(dec)

        def rounded(k):
            lhs = (F.lit(4) * num).cast(dec)
            rhs = ((2 * k + 1) * (2 * k + 1) * den).cast(dec)
            up = (lhs > rhs) | ((lhs == rhs) & (F.pmod(k, F.lit(2)) == 1))
            return F.when(up, k + 1).otherwise(k)

        return _let(_let(est, root), rounded)

    value = _let(parts, settle)
    return F.when(count >= 2, value.cast("double") / F.lit(float(10 ** dp)))
