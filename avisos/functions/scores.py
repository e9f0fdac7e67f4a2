"""Column rules on model probabilities and ratios."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

FINANCIAL = "financial_transaction"
NOT_FINANCIAL = "not_financial_transaction"
UNKNOWN = "unknown"

DEFAULT_LOWER = 0.35
DEFAULT_UPPER = 0.65
BINARY_THRESHOLD = 0.5


def check_bounds(lower: float, upper: float) -> None:
    if not lower < upper:
        raise ValueError(f"lower bound {lower} must be below upper bound {upper}")


def resolve_label(p: Column, lower: float = DEFAULT_LOWER, upper: float = DEFAULT_UPPER) -> Column:
    """Three-way label with inclusive bounds; null probability → unknown."""
    return (F.when(p >= upper, F.lit(FINANCIAL))
            .when(p <= lower, F.lit(NOT_FINANCIAL))
            .otherwise(F.lit(UNKNOWN)))


# Veltkamp splitting constant for doubles: 2^27 + 1.
_SPLIT = 134217729.0


def _split(x: Column) -> tuple[Column, Column]:
    c = x * F.lit(_SPLIT)
    high = c - (c - x)
    return high, x - high


def round_half_even(x: Column, places: int) -> Column:
    """``x`` rounded half-even to ``places`` decimals by its exact binary value.

    Python's ``round`` decides by the exact value of the double, so 0.73445
    (stored as 0.734450000000000047...) gives 0.7345. ``bround`` rounds the
    shortest decimal text instead ("0.73445", a tie, gives 0.7344). Here the
    product x·10^places is taken without error as p + err (Dekker's product);
    a product that lands exactly on a half is settled by the sign of err.
    """
    scale = float(10 ** places)
    p = x * F.lit(scale)
    xh, xl = _split(x)
    sh, sl = _split(F.lit(scale))
    err = ((xh * sh - p) + xh * sl + xl * sh) + xl * sl
    n = F.floor(p).cast("double")
    frac = p - n
    up = (F.when(frac > 0.5, F.lit(True)).when(frac < 0.5, F.lit(False))
          .when(err > 0, F.lit(True)).when(err < 0, F.lit(False))
          .otherwise(F.pmod(n, F.lit(2.0)) == 1.0))
    return (n + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))) / F.lit(scale)


def confidence(p: Column) -> Column:
    """max(p, 1 - p) rounded half-even to 4 places."""
    return round_half_even(F.greatest(p, F.lit(1.0) - p), 4)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half-even to 4 places, 0.0 when the
    denominator is 0."""
    return (F.when(denominator == 0, F.lit(0.0))
            .otherwise(round_half_even(numerator.cast("double") / denominator.cast("double"), 4)))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
