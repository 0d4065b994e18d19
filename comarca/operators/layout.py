"""Chart layout computed as columns: what a plotting library works out while
drawing (point order, bar offsets, stacked segments, colour positions)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca.constants import DODGE_WIDTH, MISSING_FILL, SPECTRAL_7
from comarca.operators.ordering import rank_labels


def line_series(df: DataFrame, x: str, series: Sequence[str], alias: str = "point_idx") -> DataFrame:
    """Number the points of each series from 1 in ascending ``x``."""
    w = Window.partitionBy(*series).orderBy(F.col(x).asc())
    return df.withColumn(alias, F.row_number().over(w).cast("int"))


def series_index(df: DataFrame, series: str, alias: str = "series_idx") -> DataFrame:
    """Dense rank from 1 of each distinct ``series`` label in code-point order."""
    return rank_labels(df, series, alias)


def dodge_bars(df: DataFrame, x: str, series: str, width: float = DODGE_WIDTH) -> DataFrame:
    """Side-by-side bars: slot, number of series and horizontal offset per x."""
    by_x = Window.partitionBy(x)
    out = df.withColumn("slot", F.dense_rank().over(by_x.orderBy(F.col(series).asc())).cast("int"))
    out = out.withColumn("n_series", F.max("slot").over(by_x).cast("int"))
    offset = F.lit(width) * ((F.col("slot") - F.lit(0.5)) / F.col("n_series") - F.lit(0.5))
    return out.withColumn("offset", offset.cast("double"))


def stack_bars(df: DataFrame, bar: str, y: str, order: Sequence[Column],
               lower: str = "ymin", upper: str = "ymax", split_sign: bool = True) -> DataFrame:
    """Lower and upper bound of each segment of a stacked bar.

    Segments stack in ``order`` from 0; the upper bound is the running sum
    up to and including the row, the lower bound that minus ``y``. With
    ``split_sign``, non-negative and negative values stack separately. Rows
    with a null ``y`` get null bounds. The window is partitioned by bar, so
    each bar is stacked by one task and bars spread over all tasks.
    """
    parts = [bar]
    if split_sign:
        parts.append(F.when(F.col(y).isNotNull(), F.col(y) < 0))
    else:
        parts.append(F.col(y).isNull())
    w = (
        Window.partitionBy(*parts)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = F.when(F.col(y).isNotNull(), F.sum(y).over(w))
    return df.withColumn(upper, running).withColumn(lower, F.col(upper) - F.col(y))


def rescale(value: Column | str, lo: Column, hi: Column) -> Column:
    """Position of ``value`` in [lo, hi]; 0.5 when lo equals hi; null stays null."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v.isNull(), F.lit(None).cast("double"))
        .when(hi == lo, F.lit(0.5))
        .otherwise((v - lo) / (hi - lo))
    )


def _rgb(hex_colour: str) -> tuple[int, int, int]:
    h = hex_colour.lstrip("#")
    return int(h[0:2], 16), int(h[2:4], 16), int(h[4:6], 16)


def diverging_colour(fill: Column | str, palette: Sequence[str] = tuple(reversed(SPECTRAL_7)),
                     missing: str = MISSING_FILL) -> Column:
    """Hex colour at position ``fill`` in [0, 1] of a palette, linear in RGB.

    The default is the Spectral scheme reversed (blue for low shares, red for
    high), as a diverging distiller scale draws it; null gives ``missing``.
    """
    f = F.col(fill) if isinstance(fill, str) else fill
    stops = [_rgb(c) for c in palette]
    n = len(stops) - 1
    t = F.least(F.greatest(f, F.lit(0.0)), F.lit(1.0)) * F.lit(float(n))
    seg = F.least(F.floor(t), F.lit(n - 1)).cast("int")
    u = t - seg

    def channel(i: int) -> Column:
        arr = F.array(*[F.lit(s[i]) for s in stops])
        a = F.get(arr, seg)
        b = F.get(arr, seg + 1)
        return F.round(a + (b - a) * u).cast("int")

    colour = F.format_string("#%02x%02x%02x", channel(0), channel(1), channel(2))
    return F.when(f.isNull(), F.lit(missing)).otherwise(colour)
