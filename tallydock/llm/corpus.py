"""Read a corpus and assign the unique, ordered keys that corpus-wide operators rely on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallydock.operators.joins import fits_broadcast
from tallydock.operators.running import assign_range_blocks, add_running_totals
from tallydock.sources.files import materialize

BROADCAST_BYTES = 32 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def type_of(df: DataFrame, column: str) -> str:
    return df.select(column).dtypes[0][1]


def with_surrogate_key(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row as ``key``, ``id``, ``text`` (empty if null) and ``row``, a struct of the original columns.

    The key is a unique long that increases with the ID. Unique integer IDs are used directly. Otherwise rows are
    numbered by ID, nulls last, and then by text, so that each duplicate row is treated as a separate document.
    """
    documents_df = df.select(
        F.col(id_column).alias("id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
        F.struct("*").alias("row"),
    )
    is_integral = isinstance(documents_df.schema["id"].dataType, IntegralType)
    if (
        is_integral
        and documents_df.selectExpr("count(*) = count(DISTINCT id)").collect()[0][0]
    ):
        return documents_df.withColumn("key", F.col("id").cast("long"))
    # The source partition ID only breaks ties between identical rows, so that duplicates also spread across tasks.
    sort_keys = [
        F.asc_nulls_last("id"),
        F.col("text"),
        F.col("tie"),
        F.col("came_from"),
    ]
    tiebreak_df = documents_df.selectExpr(
        "*", "xxhash64(string(row)) AS tie", "spark_partition_id() AS came_from"
    )
    return materialize(
        add_running_totals(
            assign_range_blocks(tiebreak_df, sort_keys), sort_keys, {"key": "1L"}
        ).drop("tie", "came_from")
    )


def join_with_auto_broadcast(
    large_df: DataFrame, lookup_df: DataFrame, how: str = "inner", on: str = "key"
) -> DataFrame:
    """Join documents, or other rows that are expensive to shuffle, with a materialized table of narrow rows.

    ``lookup_df`` is broadcast if its measured size is within ``BROADCAST_BYTES``. Otherwise both sides are shuffled.
    """
    return large_df.join(
        (
            F.broadcast(lookup_df)
            if fits_broadcast(lookup_df, BROADCAST_BYTES)
            else lookup_df
        ),
        on,
        how,
    )
