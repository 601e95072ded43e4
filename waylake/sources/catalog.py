"""Parquet tables registered in the Spark catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waylake.sources import files
from waylake.sources.tables import COMPRESSION


class Database:
    """A catalog database of external Parquet tables stored under ``location``."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        # The catalog would resolve a relative path against its own warehouse directory.
        self.location = files.qualify_path(spark, location)
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": name, "location": self.location},
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{name}")

    def save(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table, overwriting any previous run's output, and return the stored table."""
        table = f"{self.name}.{name}"
        path = f"{self.location}/{name}"
        files.check_replaceable(self.spark, path)
        self._forget(table)
        rows.write.saveAsTable(
            table,
            format="parquet",
            mode="overwrite",
            partitionBy=list(partition_by) or None,
            path=path,
            partitionOverwriteMode="static",
            **COMPRESSION,
        )
        return self.table(name).select(*rows.columns)

    def attach(self, name: str, path: str, schema: str | None = None) -> DataFrame:
        """Register files in place as an external table, inferring the schema by default."""
        catalog = self.spark.catalog
        table = f"{self.name}.{name}"
        self._forget(table)
        fields = StructType.fromDDL(schema) if schema else None
        catalog.createTable(
            table, files.qualify_path(self.spark, path), "parquet", fields
        )
        if any("=" in entry for entry in files.list_names(self.spark, path)[:1]):
            catalog.recoverPartitions(table)
        return self.table(name)

    def _forget(self, table: str) -> None:
        if not self.spark.catalog.tableExists(table):
            return
        # Dropping an external table only removes metadata; any other type would lose its data.
        if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table.")
        self.spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table})
