"""Select the top N rows of each group."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, window: WindowSpec, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first `n` rows of each `window` partition, numbered from 1 in `rank_col`.

    For `n` up to 1,000, Spark applies the limit in each task before the shuffle, so a very large
    group is never shuffled in full to a single task.
    """
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )
