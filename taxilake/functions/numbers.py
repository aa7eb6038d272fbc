"""Numeric column functions: rounding, safe percentages and display text.

Two rounding modes are in use on purpose. KPI values are rounded half away
from zero (Spark's ``round``), as the Gold tables always were. Display text
rounds the exact binary value to nearest with ties to even, which is what
``format_number`` does; 15.25 therefore shows as '15.2'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(col: Column | str) -> Column:
    """Round half away from zero to two decimals."""
    return F.round(_col(col), 2)


# Beyond this many grid steps a double no longer pins down its step to within 1e-6.
_GRID_LIMIT = 4e9


def rounded_mean(col: Column | str, unit: int, decimals: int = 2) -> Column:
    """Aggregate: the mean rounded half away from zero, exact when values lie on a 1/``unit`` grid.

    A double ``avg`` adds values in the order tasks deliver them, so a mean
    that is exactly a half cent (1.985) can land either side of it and round
    to different cents on different runs. Here each value is counted as a
    whole number of grid steps (``unit`` = 100 for cents, 60 for minutes made
    of whole seconds) and summed as a long, and the rounding is done in exact
    integer arithmetic: floor((2 * 10^d * |S| + unit * n) / (2 * unit * n)).
    Values off the grid, NaN and infinity are summed apart, as doubles, and
    added to the exact sum of the others.
    """
    c = _col(col)
    grid, odd = _grid_steps(c, unit)
    n = F.count(c)
    total = F.try_sum(grid)
    exact = (F.count(grid) == n) & total.isNotNull()
    big_total = F.abs(total).cast("decimal(38,0)")
    big_n = n.cast("decimal(38,0)")
    num = big_total * F.lit(2 * 10**decimals) + big_n * F.lit(unit)
    den = big_n * F.lit(2 * unit)
    steps_out = (num - F.pmod(num, den)) / den
    signed = F.when(total < 0, -steps_out).otherwise(steps_out).cast("double") / F.lit(float(10**decimals))
    return F.when(exact, signed).otherwise(F.round((_whole(grid, unit) + F.sum(odd)) / n, decimals))


def _grid_steps(c: Column, unit: int) -> tuple[Column, Column]:
    """A value as its whole number of 1/``unit`` steps, or else as the value itself; the other one is null."""
    scaled = c * F.lit(float(unit))
    # rint is a plain nearest-integer (round converts every row through BigDecimal);
    # a value on the grid is within 1e-6 of its step either way.
    steps = F.rint(scaled)
    on_grid = (F.abs(scaled) < F.lit(_GRID_LIMIT)) & (F.abs(scaled - steps) <= F.lit(1e-6))
    return F.when(on_grid, steps.cast("long")), F.when(~on_grid, c)


def _whole(grid: Column, unit: int) -> Column:
    return F.coalesce(F.sum(grid), F.lit(0)).cast("double") / F.lit(float(unit))


def exact_sum(col: Column | str, unit: int = 100) -> Column:
    """Aggregate: the sum, exact for values on a 1/``unit`` grid, in whatever order and number they come.

    Values off the grid are summed apart, as doubles. Null without values.
    """
    c = _col(col)
    grid, odd = _grid_steps(c, unit)
    return F.when(F.count(c) > 0, _whole(grid, unit) + F.coalesce(F.sum(odd), F.lit(0.0)))


def rounded_mean_sql(expr: str, unit: int, decimals: int = 2) -> str:
    """``rounded_mean`` as a DuckDB aggregate expression, for reference SQL."""
    scaled = f"(({expr}) * {float(unit)})"
    grid = (
        f"CASE WHEN abs({scaled}) < {_GRID_LIMIT} AND abs({scaled} - round({scaled})) <= 1e-6 "
        f"THEN CAST(round({scaled}) AS HUGEINT) END"
    )
    total, n = f"sum({grid})", f"count({expr})"
    steps = f"((2 * {10**decimals} * abs({total}) + {unit} * {n}) // (2 * {unit} * {n}))"
    return (
        f"CASE WHEN count({grid}) = {n} AND {n} > 0 THEN CAST(sign({total}) * {steps} AS DOUBLE) / "
        f"{float(10**decimals)} ELSE round((coalesce({total}, 0) / {float(unit)} + "
        f"sum(CASE WHEN {grid} IS NULL THEN {expr} END)) / {n}, {decimals}) END"
    )


def percent(part: Column | str, whole: Column | str) -> Column:
    """part * 100 / whole as a double; null when whole is 0 or null."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))


def whole_mib(num_bytes: Column | str) -> Column:
    """Bytes to whole MiB, rounded down."""
    return F.shiftright(_col(num_bytes), 20)


def fixed_text(col: Column | str, decimals: int) -> Column:
    """A number with a fixed count of decimals and no thousands separators."""
    return F.regexp_replace(F.format_number(_col(col), decimals), ",", "")


def grouped_text(col: Column | str, decimals: int) -> Column:
    """A number with a fixed count of decimals and comma thousands separators."""
    return F.format_number(_col(col), decimals)


def money_text(col: Column | str, decimals: int) -> Column:
    """'$' followed by the grouped number; a negative shows as '$-1,234'."""
    return F.concat(F.lit("$"), grouped_text(col, decimals))


def whole_label(col: Column | str) -> Column:
    """Truncate a floating point count toward zero to an integer; null for NaN or null."""
    return _col(col).try_cast("int")
