"""Typed readers for the four stored tables.

Each reader checks that the required columns are present, casts them to the
declared types and passes any extra columns through untouched.  Parquet files
carry their own schema, so a scan reads only the columns a job selects and
filters on ``day`` or ``target_day`` reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcast.schema import DAILY_LOG_SCHEMA, ENTRIES_SCHEMA, MODEL_RUNS_SCHEMA, PLANS_SCHEMA


class MissingColumnError(ValueError):
    """A required column is absent from an input table."""


def conform_schema(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Cast ``df``'s required columns to ``schema`` and keep extra columns after them.

    Raises :class:`MissingColumnError` naming ``what`` when a required column is absent.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{what}: missing required column(s) {', '.join(missing)}")
    required = [f.name for f in schema.fields]
    casts = [
        F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    extras = [F.col(c) for c in df.columns if c not in required]
    return df.select(*casts, *extras)


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str, what: str) -> DataFrame:
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        # Read as text and cast by name, so a missing column is caught and extra ones pass through.
        df = spark.read.option("header", True).csv(path)
    elif fmt == "json":
        # A column that no line has must not read as nulls, so the names come from the files.
        found = spark.read.option("primitivesAsString", True).json(path)
        kinds = {f.name: f for f in schema.fields}
        df = spark.read.schema(T.StructType([kinds.get(f.name, f) for f in found.schema.fields])).json(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform_schema(df, schema, what)


def read_daily_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The daily operating log: one row per site and day, as exported."""
    return _read(spark, path, DAILY_LOG_SCHEMA, fmt, f"daily log {path}")


def read_entry_submissions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every field-form submission, copies included."""
    return _read(spark, path, ENTRIES_SCHEMA, fmt, f"entries {path}")


def read_plans(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Submitted next-day plans, revisions and copies included."""
    return _read(spark, path, PLANS_SCHEMA, fmt, f"plans {path}")


def read_model_runs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The registry of past forecaster retrains."""
    return _read(spark, path, MODEL_RUNS_SCHEMA, fmt, f"model runs {path}")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
