"""Decimal rounding that agrees with rounding the exact binary value.

Spark's ``round``/``bround`` first turn a double into its shortest decimal
text, so 2.675 (really 2.67499999...) rounds up.  Published readings must
round the exact binary value to nearest, exact ties to even.  The helper
below does that with plain double arithmetic, so it stays inside generated
code: the product ``x * 10^n`` is split into its rounded value and its exact
error (Dekker's product), and the error decides the direction whenever the
rounded product sits exactly on a half.

The steps are added as successive columns, because each one reads its
input several times and expression trees would otherwise repeat it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2^27 + 1, splits a double into two 26-bit halves
_EXACT_LIMIT = 2.0 ** 52  # beyond this every double is already an integer


def _split_const(a: float) -> tuple[float, float]:
    c = a * _SPLITTER
    hi = c - (c - a)
    return hi, a - hi


def with_rounded(df: DataFrame, specs: Sequence[tuple[str, str, int]]) -> DataFrame:
    """Add rounded copies of double columns.

    ``specs`` lists ``(out, src, digits)``: column ``out`` becomes ``src``
    rounded to ``digits`` decimals by its exact binary value, ties to even.
    -0.0 becomes 0.0, infinities pass through and null stays null.
    """
    stages: list[dict[str, Column]] = [{}, {}, {}, {}]
    temps: list[str] = []
    for i, (out, src, digits) in enumerate(specs):
        scale = 10.0 ** digits
        s_hi, s_lo = _split_const(scale)
        x = F.col(src)
        y, c, xh, xl, f, err, fr = (f"_rnd{i}_{k}" for k in ("y", "c", "xh", "xl", "f", "e", "r"))
        temps += [y, c, xh, xl, f, err, fr]
        stages[0][y] = x * F.lit(scale)
        stages[0][c] = x * F.lit(_SPLITTER)
        stages[1][xh] = F.col(c) - (F.col(c) - x)
        stages[1][f] = F.floor(F.col(y)).cast("double")
        stages[2][xl] = x - F.col(xh)
        stages[2][fr] = F.col(y) - F.col(f) - F.lit(0.5)
        stages[3][err] = (((F.col(xh) * F.lit(s_hi) - F.col(y)) + F.col(xh) * F.lit(s_lo)
                           + F.col(xl) * F.lit(s_hi)) + F.col(xl) * F.lit(s_lo))
    for st in stages:
        df = df.withColumns(st)
    final: dict[str, Column] = {}
    for i, (out, src, digits) in enumerate(specs):
        scale = 10.0 ** digits
        x = F.col(src)
        f, err, fr = F.col(f"_rnd{i}_f"), F.col(f"_rnd{i}_e"), F.col(f"_rnd{i}_r")
        up = (F.when(fr > 0, True).when(fr < 0, False)
              .when(err > 0, True).when(err < 0, False)
              .otherwise(F.pmod(f, F.lit(2.0)) != 0))
        rounded = F.when(up, f + 1.0).otherwise(f) / F.lit(scale) + F.lit(0.0)
        finite = ~F.isnan(x) & (F.abs(x) < F.lit(_EXACT_LIMIT / scale))
        final[out] = (F.when(x.isNull(), F.lit(None).cast("double"))
                      .when(finite, rounded).otherwise(x + F.lit(0.0)))
    return df.withColumns(final).drop(*temps)


def shortest_decimal(x: Column | str) -> Column:
    """A 4-byte float read as the shortest decimal that maps back to it.

    Stored floats reach users as text, so -122.4893f is -122.4893, not the
    widened -122.48930358886719.
    """
    x = F.col(x) if isinstance(x, str) else x
    return x.cast("string").cast("double")
