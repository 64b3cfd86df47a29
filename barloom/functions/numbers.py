"""Safe numeric SQL expressions that avoid runtime errors and guard against NaN and infinity."""

from __future__ import annotations

NULL_DOUBLE = "CAST(NULL AS DOUBLE)"


def is_finite(value: str) -> str:
    """Check that a value is finite. NaN fails the check because Spark orders it above every number."""
    return f"(abs({value}) < double('Infinity'))"


def finite(value: str, otherwise: str = "NULL") -> str:
    """Replace null, NaN and infinite values with ``otherwise``."""
    return f"IF({is_finite(value)}, {value}, {otherwise})"


def round_half_up(value: str) -> str:
    """Compute ``floor(x * 10000 + 0.5) / 10000`` in double precision, or null if the result is not finite.

    Downstream steps depend on prices and returns rounded this way, so the definition is bit-exact.
    Spark's ``floor`` returns a 64-bit integer; doubles outside that range are already whole numbers.
    """
    scaled = f"(({value}) * 1e4 + 0.5D)"
    return _null_unless_finite(
        scaled, f"IF(abs({scaled}) < 9e18, floor({scaled}), {scaled}) / 1e4"
    )


def round_result(value: str) -> str:
    """Round an output value to four decimal places, or return null if it is not finite."""
    return _null_unless_finite(
        f"({value})", f"IF(abs({value}) < 1e15, rint(({value}) * 1e4) / 1e4, {value})"
    )


def to_fixed_point(value: str) -> str:
    """Scale a four-decimal value to a whole number so sums are exact regardless of addition order."""
    return f"rint(({value}) * 1e4)"


def percent_change(value: str, base: str) -> str:
    """Compute the percentage change from ``base`` to ``value``, or null if the base is null or zero."""
    return f"(try_divide({value} - {base}, {base}) * 100)"


def clamp(value: str, lower_bound: float, upper_bound: float) -> str:
    """Clamp a non-null value to an inclusive range."""
    return f"greatest({float(lower_bound)}D, least({float(upper_bound)}D, {value}))"


def has_multiple_values(value: str) -> str:
    """Check whether a group has multiple distinct values. Merged variance has too much rounding error for this."""
    return f"(min({value}) < max({value}))"


def correlation(x: str, y: str) -> str:
    """Compute a group's Pearson correlation, or null if either input is constant (``corr`` would fail the job)."""
    coefficient = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF({has_multiple_values(x)} AND {has_multiple_values(y)}, {coefficient}, NULL)"


def _null_unless_finite(value: str, result: str) -> str:
    """Return ``result`` if ``value`` is finite, otherwise null.

    ``x - x`` is NaN unless x is finite, and adding the resulting zero normalizes -0.0 to 0.0. Unlike ``CASE``,
    this form lets Spark evaluate x once. With around thirty rounded columns per row, that keeps the generated
    method below the JVM's size limit for JIT compilation.
    """
    return f"nanvl({result} + ({value} - {value}), NULL)"
