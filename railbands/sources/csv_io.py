"""CSV reading and writing with header and explicit schemas.

Spark's CSV defaults apply: values are written as UTF-8 with a header, surrounding spaces of text values
are trimmed on write and an empty text reads back as NULL.  Writing to an existing path fails unless
``mode='overwrite'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from railbands.session import ensure_checkpoint_dir
from railbands.sources.csv_records import examine_csv, parse_records


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None, escape: str = "\\") -> DataFrame:
    """Read a CSV file or a folder of CSV files; types are inferred unless ``schema`` is given.

    Every file has a header, and its columns are found by their names there, in whatever order each file has them.  A
    column of ``schema`` that a file lacks is an error; others are left out.  Quoted text may hold line breaks, and a
    large file is read by many tasks all the same.  ``escape`` stands before a quote inside quoted text: a backslash, as
    Spark writes it, or another quote."""
    found = examine_csv(spark, path, escape)
    reader = spark.read.option("header", True).option("encoding", "UTF-8").option("escape", escape)
    plain = len(found.headers) < 2 and not found.broken  # then Spark's reader gives the same rows
    if schema is None:
        return reader.option("inferSchema", True).csv(path) if plain else parse_records(found, None)
    wanted = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    header = reader.csv(path).columns
    folders = set(header).difference(*found.headers)
    for names in found.headers:
        missing = [f.name for f in wanted.fields if f.name not in folders.union(names)]
        if missing:
            raise ValueError(f"{path} lacks columns {missing}")
    if not plain:
        return parse_records(found, wanted)
    types = {f.name: f.dataType for f in wanted.fields}
    in_file = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header]) if header else wanted
    return reader.schema(in_file).csv(path).select(*[f"`{f.name}`" for f in wanted.fields])


def csv_sink(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists",
             partition_by: list[str] | None = None, keep_spaces: bool = False, stored: bool = False) -> None:
    """Write ``df`` as UTF-8 CSV with a header.

    ``single_file`` funnels the rows through one writer task and should only be asked for small outputs.
    The rows are checkpointed first, so everything before the write runs in parallel, unless ``stored`` says that they
    are already; a sorted ``df`` keeps its order because ``coalesce(1)`` does not shuffle.  ``keep_spaces``
    writes text values without trimming their surrounding spaces.
    """
    if single_file and not stored:
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode).option("header", True).option("encoding", "UTF-8")
    if keep_spaces:
        writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def value_counts_sink(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a long value-count table as one CSV folder per column (``column_name=<col>/``),
    each holding ``id``, ``value`` and ``count``; a single distributed write for all columns."""
    csv_sink(counts.select("column_name", "id", "value", "count"), path, mode=mode,
             partition_by=["column_name"], keep_spaces=True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds the ``_SUCCESS`` marker that a committed Spark write leaves."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())
