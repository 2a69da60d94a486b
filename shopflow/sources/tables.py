"""Reading the raw tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shopflow.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns of ``df``, failing on a missing column or type change.

    Nullability is not compared: Parquet writers mark most columns nullable.
    Extra stored columns are dropped by the projection, so they are never read.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and enforce its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    return check_schema(df, TABLES[name], name)


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read managed table ``database.name`` and enforce the declared schema of ``name``."""
    return check_schema(spark.table(f"`{database}`.`{name}`"), TABLES[name], f"{database}.{name}")


def read_written(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A table that a job writes at ``path``; without rows while nothing has been written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # no such folder yet
        fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
