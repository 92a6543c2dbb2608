"""Log-scale bucketing for coarse histograms of values with an unknown range."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values within a bucket differ by about 2%, and the full double range needs under 100,000 buckets.
_BANDS_PER_DOUBLING = 32


def log_band(value_col: str) -> Column:
    """Return the log-scale bucket index, which is monotonically non-decreasing in the value."""
    return F.expr(
        f"rint(signum({value_col}) * log2(abs({value_col}) + 1) * {_BANDS_PER_DOUBLING})"
    )
