"""Fixed-size sampling per group, without sorting whole groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# With an expected 2 * k candidates plus this margin, the probability of too few is below 1e-21.
_OVERSAMPLE_MARGIN = 100


def sample_bottom_k(
    df: DataFrame, keys: Sequence[str], group_size_col: str, k: int
) -> DataFrame:
    """Return the ``k`` rows of each group with the lowest ``lot``, numbered by ``position``.

    The sampling key ``lot`` must be uniform between 0 and 1, and ``group_size_col`` must hold the
    group's row count. A pre-filter then reduces a group of any size to a few hundred candidates.
    """
    candidates = df.filter(
        F.col("lot") * F.col(group_size_col) <= 2 * k + _OVERSAMPLE_MARGIN
    )
    position = F.row_number().over(Window.partitionBy(*keys).orderBy("lot"))
    return candidates.withColumn("position", position).filter(F.col("position") <= k)
