"""Recording and retrieval of load metrics."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.sources.warehouse import Load, Snapshot, Table

_log = logging.getLogger(__name__)


def summary_to_dict(summary: DataFrame) -> dict:
    """Convert a single-row summary to a dict, casting dates to strings."""
    date_casts = {
        name: F.col(name).cast("string")
        for name, data_type in summary.dtypes
        if data_type == "date"
    }
    return summary.withColumns(date_casts).collect()[0].asDict()


def report(load: Load, table: Table, metrics: dict) -> None:
    """Log a table's metrics and record them in the load metadata, so they are committed with the table."""
    _log.info("%s: %s", table.name, metrics)
    load.marks[f"report:{table.name}"] = metrics


def get_last_load_metrics(snapshot: Snapshot, table: Table) -> dict:
    """Return the metrics recorded by the table's most recent load."""
    return snapshot.marks.get(f"report:{table.name}", {})
