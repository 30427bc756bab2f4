"""Register tables in the session catalog and run analyst SQL queries against them."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from comeback.session import resolve_output_dir

# Identifies the catalog entries created by this module. Only these entries may be replaced.
EXTERNAL_TABLE_COMMENT = "External table registered by comeback"


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def register_table(spark: SparkSession, namespace: str, name: str, path: str) -> None:
    """Register the Parquet data at ``path`` as the external table ``namespace.name``, without copying it."""
    qualified_name = _quote_identifier(namespace, name)
    if not spark.catalog.databaseExists(_quote_identifier(namespace)):
        database_location = resolve_output_dir(spark, None, "namespace")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {{home}}",
            home=database_location,
        )
    if spark.catalog.tableExists(qualified_name):
        existing_table = spark.catalog.getTable(qualified_name)
        if (existing_table.tableType, existing_table.description) != (
            "EXTERNAL",
            EXTERNAL_TABLE_COMMENT,
        ):
            raise ValueError(f"{namespace}.{name} exists and belongs to someone else")
        # Dropping an external table removes only the catalog entry, not the data files.
        spark.sql("DROP TABLE IDENTIFIER(:table)", args={"table": qualified_name})
    spark.catalog.createTable(
        qualified_name, path, "parquet", description=EXTERNAL_TABLE_COMMENT
    )
    if any(column.isPartition for column in spark.catalog.listColumns(qualified_name)):
        spark.catalog.recoverPartitions(qualified_name)


def run_sql(
    spark: SparkSession,
    sql: str,
    namespace: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run ``sql``, resolving unqualified table names in ``namespace``.

    ``parameters`` fill the ``:name`` placeholders. Spark binds them as literals, so their contents,
    including quotes, are never parsed as SQL.
    """
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(_quote_identifier(namespace))
    try:
        return spark.sql(sql, args=dict(parameters or {}))
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
