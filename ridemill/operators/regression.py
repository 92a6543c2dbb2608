"""Ordinary least squares regression per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative tolerance below which a standard deviation or determinant is treated as rounding error.
_EPSILON = 1e-12


def fit_planes(df: DataFrame, keys: Sequence[str], x: str, y: str, z: str) -> DataFrame:
    """Fit ``z = intercept + x_slope * x + y_slope * y`` by exact least squares for each group.

    Returns the keys, ``size``, the three coefficients and ``rmse``; the last four are null if the
    solution is not unique. One aggregation computes means and covariances, which merge without loss
    of precision, and the normal equations are then solved per group in closed form.
    """
    axes = {"x": x, "y": y, "z": z}
    pairs = ("xx", "xy", "xz", "yy", "yz", "zz")
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("size"),
        *(F.avg(column).alias(f"mean_{axis}") for axis, column in axes.items()),
        *(F.covar_pop(axes[a], axes[b]).alias(a + b) for a, b in pairs),
    )
    mean_x, mean_y, mean_z = (F.col(f"mean_{axis}") for axis in axes)
    xx, xy, xz, yy, yz, zz = map(F.col, pairs)
    determinant = xx * yy - xy * xy
    is_full_rank = (
        (F.sqrt(xx) > _EPSILON * F.abs(mean_x))
        & (F.sqrt(yy) > _EPSILON * F.abs(mean_y))
        & (determinant > _EPSILON * xx * yy)
    )
    x_slope = F.when(is_full_rank, (xz * yy - yz * xy) / determinant)
    y_slope = F.when(is_full_rank, (yz * xx - xz * xy) / determinant)
    return moments.select(
        *keys,
        "size",
        (mean_z - x_slope * mean_x - y_slope * mean_y).alias("intercept"),
        x_slope.alias("x_slope"),
        y_slope.alias("y_slope"),
        F.sqrt(F.abs(zz - x_slope * xz - y_slope * yz)).alias("rmse"),
    )
