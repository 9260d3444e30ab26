"""Growth KPIs over yearly panels, as window expressions.

All operators here partition by the entity key and order by the period, so a
chain of them plans as one hash exchange and one sort. Windows count rows, not
periods: a gap in years does not shorten a window or break a change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.parse import finite_or_null
from almanac.operators.sequence import with_rows_before

Keys = str | Sequence[str]


def _keys(entity: Keys) -> list[str]:
    return [entity] if isinstance(entity, str) else list(entity)


def series_window(entity: Keys, period: Keys):
    return Window.partitionBy(*_keys(entity)).orderBy(*_keys(period))


def _running(entity: Keys, period: Keys):
    return series_window(entity, period).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _whole(entity: Keys, period: Keys):
    return series_window(entity, period).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _trailing(entity: Keys, period: Keys, n: int):
    return series_window(entity, period).rowsBetween(-(n - 1), Window.currentRow)


def derive_total(df: DataFrame, a: str = "population", b: str = "gdp_per_capita_usd",
                 out: str = "gdp_total_usd") -> DataFrame:
    """out = a * b; null if either is null or the product is not finite."""
    return df.withColumn(out, finite_or_null(F.col(a) * F.col(b)))


def abs_change(df: DataFrame, entity: Keys, period: Keys, value: str, out: str) -> DataFrame:
    """Value minus the previous row's value; null if either is null."""
    prev = f"_{out}_prev"
    with_prev = df.withColumn(prev, F.lag(value).over(series_window(entity, period)))
    return with_prev.withColumn(out, finite_or_null(F.col(value) - F.col(prev))).drop(prev)


def _ratio_change(cur: Column, prev: Column) -> Column:
    return finite_or_null(F.when(prev != 0, (cur / prev - 1) * 100))


def pct_change(df: DataFrame, entity: Keys, period: Keys, value: str, out: str,
               fill: str | None = "forward") -> DataFrame:
    """Percent change from the previous row.

    With fill='forward' a null is first replaced by the last non-null earlier
    value of the entity, so a null after a value gives 0. With fill=None the
    raw values are compared. Null when either side is null or the previous one
    is zero.
    """
    w = series_window(entity, period)
    prev = f"_{out}_prev"
    if fill is None:
        cur, base = value, df
    elif fill == "forward":
        cur = f"_{out}_filled"
        base = df.withColumn(cur, F.last(value, ignorenulls=True).over(_running(entity, period)))
    else:
        raise ValueError(f"unknown fill {fill!r}")
    with_prev = base.withColumn(prev, F.lag(cur).over(w))
    out_df = with_prev.withColumn(out, _ratio_change(F.col(cur), F.col(prev))).drop(prev)
    return out_df if cur == value else out_df.drop(cur)


def _growth(first: Column, last: Column, k: Column) -> Column:
    """((last / first) ^ (1 / (k - 1)) - 1) * 100 with the report's guards."""
    ratio = last / first
    value = (F.pow(ratio, F.lit(1.0) / (k - 1)) - 1) * 100
    ok = (k >= 2) & (first != 0) & ~((ratio < 0) & (k > 2))
    return finite_or_null(F.when(ok, value))


def cagr_attach(df: DataFrame, entity: Keys, period: Keys, value: str, out: str,
                window: int = 25, count_out: str | None = None) -> DataFrame:
    """Trailing compound growth over the entity's last `window` non-null values,
    repeated on every row of the entity (not a rolling value)."""
    idx, n = f"_{out}_i", f"_{out}_n"
    with_counts = df.withColumns({
        idx: F.count(value).over(_running(entity, period)),
        n: F.count(value).over(_whole(entity, period)),
    })
    k = F.least(F.col(n), F.lit(window))
    whole = _whole(entity, period)
    first, last = f"_{out}_first", f"_{out}_last"
    ends = with_counts.withColumns({
        first: F.max(F.when(F.col(value).isNotNull() & (F.col(idx) == F.col(n) - k + 1),
                            F.col(value))).over(whole),
        last: F.last(value, ignorenulls=True).over(whole),
    })
    result = ends.withColumn(out, _growth(F.col(first), F.col(last), k))
    if count_out:
        result = result.withColumn(count_out, F.col(n))
    return result.drop(idx, n, first, last)


def cagr_summary(df: DataFrame, entity: Keys, period: Keys, values: dict[str, str],
                 window: int = 25, counts: dict[str, str] | None = None) -> DataFrame:
    """One row per entity with the trailing growth of each measure.

    `values` maps a measure to its output column; `counts` maps a measure to a
    column holding its number of non-null values.
    """
    counts = counts or {}
    keyed = df
    for m, out in values.items():
        keyed = cagr_attach(keyed, entity, period, m, out, window, counts.get(m))
    outs = list(values.values()) + list(counts.values())
    return keyed.groupBy(*_keys(entity)).agg(*[F.first(c).alias(c) for c in outs])


def rolling_mean(df: DataFrame, entity: Keys, period: Keys, value: str, out: str,
                 window: int = 5, min_periods: int = 1) -> DataFrame:
    """Mean of the non-null values among this row and the `window - 1` before it."""
    w = _trailing(entity, period, window)
    cnt, avg = f"_{out}_count", f"_{out}_avg"
    framed = df.withColumns({cnt: F.count(value).over(w), avg: F.avg(value).over(w)})
    mean = F.when(F.col(cnt) >= min_periods, F.col(avg))
    return framed.withColumn(out, finite_or_null(mean)).drop(cnt, avg)


def rolling_compound(df: DataFrame, entity: Keys, period: Keys, value: str, out: str,
                     window: int = 5, min_periods: int = 1, slices: Column | None = None) -> DataFrame:
    """(prod(1 + r/100) - 1) * 100 over the non-null percent rates r among this
    row and the `window - 1` before it. Zero and negative factors count as they
    are, which `exp(sum(log))` could not do.

    For series too long for one task, `slices` gives the part of the series that
    a row belongs to; it must not decrease with the period. Each part then has
    its own window and gets the rows before it that its first rows need.
    """
    if slices is not None:
        parts = with_rows_before(df, _keys(entity), _keys(period), window - 1, slices)
        found = rolling_compound(parts, [*_keys(entity), "_slice"], period, value, out, window, min_periods)
        return found.where(~F.col("_before")).drop("_slice", "_before")
    w = _trailing(entity, period, window)
    cnt, prod = f"_{out}_count", f"_{out}_prod"
    framed = df.withColumns({cnt: F.count(value).over(w),
                             prod: F.product(1 + F.col(value) / 100).over(w)})
    compound = F.when(F.col(cnt) >= min_periods, (F.col(prod) - 1) * 100)
    return framed.withColumn(out, finite_or_null(compound)).drop(cnt, prod)


KPI_COLUMNS = (
    "gdp_total_usd", "pop_abs_change", "pop_pct_change", "gdp_pc_abs_change_usd",
    "gdp_pc_pct_change", "pop_cagr_25y", "gdp_pc_cagr_25y", "inflation_ma_5y",
    "inflation_cum_5y",
)


def panel_kpis(df: DataFrame, entity: Keys, period: Keys = "year", fill: str | None = "forward",
               cagr_window: int = 25, rolling_window: int = 5) -> DataFrame:
    """Add the nine report KPIs to a panel with population, gdp_per_capita_usd
    and inflation_pct. All windows share one partitioning and order."""
    out = derive_total(df)
    out = abs_change(out, entity, period, "population", "pop_abs_change")
    out = pct_change(out, entity, period, "population", "pop_pct_change", fill)
    out = abs_change(out, entity, period, "gdp_per_capita_usd", "gdp_pc_abs_change_usd")
    out = pct_change(out, entity, period, "gdp_per_capita_usd", "gdp_pc_pct_change", fill)
    out = cagr_attach(out, entity, period, "population", "pop_cagr_25y", cagr_window)
    out = cagr_attach(out, entity, period, "gdp_per_capita_usd", "gdp_pc_cagr_25y", cagr_window)
    out = rolling_mean(out, entity, period, "inflation_pct", "inflation_ma_5y", rolling_window)
    out = rolling_compound(out, entity, period, "inflation_pct", "inflation_cum_5y", rolling_window)
    return out
