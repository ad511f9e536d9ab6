"""Reading the quote tables.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).  Reads are lazy, so filters
and projections downstream are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUOTE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("company", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("departure", T.StringType()),
    T.StructField("arrival", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("vehicle_class", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("fare", T.StringType()),
    T.StructField("seats", T.IntegerType()),
    T.StructField("meta", T.StringType()),
    T.StructField("insert_date", T.TimestampNTZType()),
])

QUOTE_COLUMNS = [f.name for f in QUOTE_SCHEMA.fields]

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("departure", T.TimestampNTZType()),
    T.StructField("arrival", T.TimestampNTZType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("vehicle_class", T.StringType()),
    T.StructField("fare", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

SCHEMAS = {"ticket_quotes": QUOTE_SCHEMA, "quote_csv_lines": CSV_LINES_SCHEMA, "quote_requests": REQUEST_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; known tables are checked against their schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is not None:
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"{name} lacks columns {missing}")
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticket_quotes")
