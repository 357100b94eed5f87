"""Catalog registration, so any session with the same catalog and storage can query warehouse tables by name.

Each table is registered as an external table with one partition per folder, plus a view over the published folders.
The view is replaced atomically, so readers never see a partial load.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallydock.sources.files import HadoopFileSystem

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def qualify_table_name(database: str, name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in (database, name))


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _digest(*parts: str) -> str:
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


def _format_partition_clause(location: str, folder: str) -> str:
    partition_values = (part.split("=") for part in folder.split("/")[1:])
    partition_spec = [
        f"{column} = {'NULL' if value == NULL_PARTITION else _quote_sql_literal(value)}"
        for column, value in partition_values
    ]
    partition_spec.append(f"folder = {_quote_sql_literal(_digest(folder))}")
    return f"PARTITION ({', '.join(partition_spec)}) LOCATION {_quote_sql_literal(f'{location}/{folder}')}"


def share_table(
    spark: SparkSession,
    database: str,
    name: str,
    schema: StructType,
    partition_columns: Sequence[str],
    location: str,
    folders: Sequence[str],
) -> None:
    """Create or replace the view ``database.name`` over ``folders`` under ``location``, unless it is up to date."""
    location, view = HadoopFileSystem(spark, location).address(
        location
    ), qualify_table_name(database, name)
    external_table = qualify_table_name(
        database, f"{name}_files_{_digest(location, schema.json())}"
    )
    fingerprint = f"state {_digest(external_table, *folders)}"
    if (
        spark.catalog.tableExists(view)
        and spark.catalog.getTable(view).description == fingerprint
    ):
        return
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {external_table} ({schema.toDDL()}, folder string) USING parquet
        PARTITIONED BY ({", ".join([*partition_columns, "folder"])}) LOCATION {_quote_sql_literal(location)}"""
    )
    if folders:
        spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(_format_partition_clause(location, f) for f in folders)}"
        )
    published_digests = (
        ", ".join(_quote_sql_literal(_digest(folder)) for folder in folders) or "NULL"
    )
    spark.sql(
        f"""CREATE OR REPLACE VIEW {view} COMMENT '{fingerprint}'
        AS SELECT {", ".join(schema.names)} FROM {external_table} WHERE folder IN ({published_digests})"""
    )
