"""Publish tables to the Spark catalog so that SQL and reporting tools can query them by name."""

from __future__ import annotations

from docketry.sources.folder import Folder
from docketry.sources.table import Table, build_partition_predicate


def create_schema(schema: str, location: Folder) -> None:
    """Create the schema at ``location`` if it does not already exist in the catalog."""
    path = location.qualified_path().replace("\\", "\\\\").replace("'", "\\'")
    location.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION '{path}'"
    )


def publish_view(schema: str, table: Table) -> None:
    """Point the view ``<schema>.<table name>`` at the table's current snapshot in one statement."""
    spec = table.layout
    scans = (
        [f"parquet.{_quote_identifier(table.snapshot.adopted)}"]
        if table.is_adopted
        else []
    )
    for write in table.snapshot.writes:
        path = (table.data / write.name).qualified_path()
        predicate = (
            build_partition_predicate(spec, write.partitions)
            if write.replaced
            else "true"
        )
        scans.append(f"parquet.{_quote_identifier(path)} WHERE {predicate}")
    columns = ", ".join(
        f"CAST({name if scans else 'NULL'} AS {data_type.simpleString()}) AS {name}"
        for name, data_type in spec.types.items()
    )
    query = " UNION ALL ".join(
        f"SELECT {columns} FROM {scan}" for scan in scans or ["range(0)"]
    )
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(schema)}.{spec.name} AS {query}"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
