"""Read and write job outputs, with one subfolder per named result."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from kilocast.schema import FILE_HEADERS, to_file_headers
from kilocast.session import map_concurrently
from kilocast.storage.scratch import new_folder
from kilocast.storage.tables import PartitionedTable

EXPORT_FORMATS = {
    "csv": {"header": "true", "dateFormat": "yyyy-MM-dd", "escape": '"'},
    "json": {"dateFormat": "yyyy-MM-dd'T00:00:00.000'", "ignoreNullFields": "false"},
}

_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class Outputs:
    """A job's output folder. Writes overwrite results by name, so reruns are idempotent."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Outputs:
        """Create an ``Outputs`` for ``folder``, or for a new scratch folder if none is given."""
        return cls(spark, folder or new_folder(spark, "outputs"))

    def path(self, name: str) -> str:
        """Return the output path for ``name``."""
        return f"{self.folder}/{name}"

    def write_table(self, name: str, df: DataFrame, **options: str) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
        df.write.options(**options).parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently using ``write_table``."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.write_table(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))

    def table(
        self, name: str, schema: str, partitioning: Mapping[str, Column]
    ) -> PartitionedTable:
        """Return a partitioned table that is updated incrementally across runs."""
        return PartitionedTable(self.spark, self.path(name), schema, partitioning)

    def write_csv(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Write ``<name>.csv`` with Russian headers and the byte order mark (BOM) Excel needs.

        Spark has no option to write a BOM, so it is prepended to the first header.
        """
        df = to_file_headers(df)
        partition_columns = [
            FILE_HEADERS.get(column, column) for column in partition_by
        ]
        first_column = next(
            column for column in df.columns if column not in partition_columns
        )
        self._write(
            name,
            "csv",
            df.withColumnRenamed(first_column, _BYTE_ORDER_MARK + first_column),
            *partition_columns,
        )

    def write_json(self, name: str, df: DataFrame) -> None:
        """Write ``<name>.json`` as JSON Lines, with ISO dates and explicit nulls."""
        self._write(name, "json", to_file_headers(df))

    def export(self, name: str, df: DataFrame) -> None:
        """Write CSV and JSON. Each write evaluates ``df``, so materialize it first if expensive."""
        map_concurrently(
            self.spark, lambda write: write(name, df), [self.write_csv, self.write_json]
        )

    def read_export(self, name: str, file_format: str, schema: StructType) -> DataFrame:
        """Read an export in ``file_format``, using the column names and types of ``schema``."""
        file_schema = StructType(
            [StructField(FILE_HEADERS.get(f.name, f.name), f.dataType) for f in schema]
        )
        reader = (
            self.spark.read.format(file_format)
            .schema(file_schema)
            .option("mode", "FAILFAST")
        )
        export_df = reader.load(
            self.path(f"{name}.{file_format}"), **EXPORT_FORMATS[file_format]
        )
        return export_df.select(*file_schema.names).toDF(*schema.names)

    def _write(
        self, name: str, file_format: str, df: DataFrame, *partition_by: str
    ) -> None:
        df.write.partitionBy(*partition_by).save(
            self.path(f"{name}.{file_format}"),
            format=file_format,
            mode="overwrite",
            partitionOverwriteMode="static",
            **EXPORT_FORMATS[file_format],
        )
