"""Reading the raw source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickhouse.schemas import SOURCE_SCHEMAS


class SchemaMismatchError(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def source_path(source_dir: str, table: str) -> str:
    """Path of a source table's Parquet data in a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Scan one source table of a folder of Parquet tables, lazily."""
    return spark.read.parquet(source_path(source_dir, table))


def validate_schema(stored: StructType, declared: StructType, table: str) -> None:
    """Raise if a declared column is missing or typed differently in ``stored``."""
    by_name = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in by_name:
            raise SchemaMismatchError(f"{table}: declared column '{field.name}' is missing")
        if by_name[field.name] != field.dataType:
            raise SchemaMismatchError(
                f"{table}: column '{field.name}' is stored as {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_typed(spark: SparkSession, path: str | list[str], declared: StructType, table: str | None = None) -> DataFrame:
    """Read a Parquet table, or some files of it, with its declared schema.

    The stored schema (file footers only, no rows) is checked first; a
    missing or mistyped declared column fails with its name. Columns beyond
    the declared ones are dropped; rows are returned unchanged.
    """
    df = spark.read.parquet(*([path] if isinstance(path, str) else path))
    validate_schema(df.schema, declared, table or str(path))
    return df.select(*declared.names)


def read_typed_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A source table read with its declared schema (see ``read_typed``)."""
    return read_typed(spark, source_path(source_dir, table), SOURCE_SCHEMAS[table], table)


def source_view(spark: SparkSession, path: str, name: str, columns: str = "*", rest: str = "") -> None:
    """Expose a source folder under a temporary view name.

    The view keeps its SQL text, so Spark lists the folder again whenever the view is read.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {columns} FROM parquet.`{path}` {rest}")


def staging_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a source unchanged under a temporary view name."""
    df.createOrReplaceTempView(name)
    return df
