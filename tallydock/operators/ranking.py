"""Global and per-group top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, globally or ``per`` group, with a 1-based ``row_position``.

    In both cases Spark applies the limit within each task before the shuffle, so a large group is never sent to a
    single task in full.
    """
    if not per:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("row_position", row_number).where(f"row_position <= {n}")
