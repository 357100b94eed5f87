"""Hosted order lines: typed rows from a second database, with service flags entered manually as text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.parsing import flag_from_text, strict_flag
from tallydock.functions.periods import truncate_to_month
from tallydock.functions.service import SERVICE_FLAGS, IN_FULL, ON_TIME
from tallydock.operators.columns import add_missing_columns, retype_columns


def with_stored_flags(hosted: DataFrame) -> DataFrame:
    """Add ``month`` and convert text flags to booleans, where only 't' is true. Boolean flags are unchanged."""
    columns = set(hosted.columns)
    renamed = hosted.withColumnsRenamed(
        {f"{flag}_flag": flag for flag in SERVICE_FLAGS if flag not in columns}
    )
    return retype_columns(renamed, SERVICE_FLAGS, "boolean", strict_flag).withColumn(
        "month", truncate_to_month("order_placement_date")
    )


def with_backfilled_flags(hosted: DataFrame) -> DataFrame:
    """Add nullable boolean flags, using the recorded value if present and otherwise deriving it from dates and quantities.

    ``flags_filled`` counts the flags that had to be derived. Flags set by an earlier run are preserved.
    """
    recorded_flags = {
        f"_recorded_{flag}": flag_from_text(f"{flag}_flag") for flag in SERVICE_FLAGS
    }
    filled_count_sql = " + ".join(
        f"CAST(_recorded_{flag} IS NULL AND {flag} IS NOT NULL AS INT)"
        for flag in SERVICE_FLAGS
    )
    df = add_missing_columns(
        hosted, dict.fromkeys(SERVICE_FLAGS, "boolean")
    ).withColumns(recorded_flags)
    for flag, derived_sql in {
        "in_full": IN_FULL,
        "on_time": ON_TIME,
        "otif": "in_full AND on_time",
    }.items():
        df = df.withColumn(
            flag, F.expr(f"coalesce({flag}, _recorded_{flag}, {derived_sql})")
        )
    return df.withColumn("flags_filled", F.expr(filled_count_sql)).drop(*recorded_flags)
