"""Binning of readings and increments into the model's categories, and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorscope.schemas import BUMP_LABELS, IR_LABELS, WALL_LABELS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_category(distance: str | Column) -> Column:
    """Wall distance bin: below 500, up to 1500, up to 3000, above.

    Upper bounds are inclusive, so ``Close`` holds both 500 and 1500; negative
    distances fall in the first bin. A ``Bucketizer`` cannot express this,
    because its bins are all half-open on the right.
    """
    d = _col(distance)
    return (
        F.when(d < 500, F.lit(WALL_LABELS[0]))
        .when(d <= 1500, F.lit(WALL_LABELS[1]))
        .when(d <= 3000, F.lit(WALL_LABELS[2]))
        .when(d.isNotNull(), F.lit(WALL_LABELS[3]))
    )


def ir_category(ir: str | Column) -> Column:
    """IR level: below 500 Low, up to 1500 Medium, else High."""
    v = _col(ir)
    return (
        F.when(v < 500, F.lit(IR_LABELS[0]))
        .when(v <= 1500, F.lit(IR_LABELS[1]))
        .when(v.isNotNull(), F.lit(IR_LABELS[2]))
    )


def bump_category(increment: str | Column) -> Column:
    """Bump increment bin: '0', '1', '2' or 'More than 2'."""
    v = _col(increment)
    return (
        F.when(v == 0, F.lit(BUMP_LABELS[0]))
        .when(v == 1, F.lit(BUMP_LABELS[1]))
        .when(v == 2, F.lit(BUMP_LABELS[2]))
        .when(v.isNotNull(), F.lit(BUMP_LABELS[3]))
    )


def round_half_even(value: str | Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals with exact halves going to the even digit.

    ``rint(x * 10^d) / 10^d`` matches NumPy's rounding of probabilities (1/8
    gives 0.12), which Spark's ``round`` and ``bround`` do not always do.
    """
    scale = float(10**digits)
    return F.rint(_col(value) * F.lit(scale)) / F.lit(scale)


def is_number(value: str | Column) -> Column:
    """True when a double is neither null nor NaN."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v)
