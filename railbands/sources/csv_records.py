"""Records of CSV files whose columns stand in different orders or whose fields hold line breaks.

Files are read as lines, in the byte ranges (blocks) that Spark deals to its tasks, so one large file is read by many.
Whether a line break ends a record depends on the quotes before it.  A first pass therefore counts the quotes of each
block, and their sum before a block tells whether it begins inside a quoted field.  The second pass puts the lines of
each block together; only the pieces of records that cross from one block into the next are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railbands.session import ensure_checkpoint_dir

WHOLE, LATER_PART, LAST_PART, FIRST_PART = range(4)
_GUESSES = ["int", "bigint", "double", "timestamp"]


@dataclass
class CsvFolder:
    """What the first pass found: the lines, a row for each block, the different headers, and the blocks that begin
    inside a quoted field (one entry per block at most).  ``broken`` says whether any field holds a line break."""

    lines: DataFrame
    blocks: DataFrame
    headers: list[list[str]]
    inside: set[tuple[str, int]]
    broken: bool
    escape: str


def odd_quotes(lines: pa.Array, escape: str) -> list[bool]:
    """Whether each line has an odd number of quotes that open or close a field."""
    if escape != '"':
        lines = pc.replace_substring_regex(lines, "\\" + escape + ".", "")
    return pc.equal(pc.bit_wise_and(pc.count_substring(lines, '"'), 1), 1).to_pylist()


def header_names(header: Column) -> Column:
    """Column names of a header line, without quotes and surrounding spaces."""
    return F.transform(F.split(F.regexp_replace(header, "^﻿|\r$", ""), ",", -1), lambda h: F.trim(F.regexp_replace(h, '"', "")))


def examine_csv(spark: SparkSession, path: str, escape: str) -> CsvFolder:
    """Find the headers, and where quoted fields hold line breaks, in one pass over the files."""
    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, rows = None, []
        for batch in batches:
            lines, files, blocks = batch.columns
            odd = odd_quotes(lines, escape)
            for i, place in enumerate(zip(files.to_pylist(), blocks.to_pylist(), strict=True)):
                if place != at:
                    at = place
                    rows.append([*place, False, False, lines[i].as_py() if place[1] == 0 else None])
                if odd[i]:
                    rows[-1][2] = not rows[-1][2]
                    rows[-1][3] = True
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(["file", "block", "odd", "broken", "header"], zip(*rows, strict=True), strict=True)),
                                             pa.schema([("file", pa.string()), ("block", pa.int64()), ("odd", pa.bool_()),
                                                        ("broken", pa.bool_()), ("header", pa.string())]))

    ensure_checkpoint_dir(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    blocks = lines.mapInArrow(facts, "file string, block bigint, odd boolean, broken boolean, header string")
    blocks = blocks.withColumn("header", header_names(F.col("header"))).checkpoint()
    summary = blocks.agg(F.sort_array(F.collect_set("header")).alias("headers"), F.coalesce(F.max("broken"), F.lit(False)).alias("broken")).first()
    inside = set()
    if summary["broken"]:
        before = F.sum(F.col("odd").cast("int")).over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
        inside = {(r["file"], r["block"]) for r in blocks.withColumn("before", before).where("before % 2 = 1").select("file", "block").collect()}
    return CsvFolder(lines, blocks, summary["headers"], inside, summary["broken"], escape)


def csv_records(found: CsvFolder) -> DataFrame:
    """``(file, text)``: every record of the files but their headers, with its line breaks."""
    inside, escape = found.inside, found.escape

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, begun = None, [], WHOLE
        rows: list[tuple] = []

        def leave() -> None:
            """The block ends inside a field: the record goes on in the next block, if that begins inside one."""
            if held:
                rows.append((*at, LATER_PART if begun == LAST_PART else FIRST_PART, "\n".join(held)))

        for batch in batches:
            lines, files, blocks = batch.columns
            for line, odd, *place in zip(lines.to_pylist(), odd_quotes(lines, escape), files.to_pylist(), blocks.to_pylist(), strict=True):
                if place != at:
                    leave()
                    at, held = place, []
                    begun = LAST_PART if tuple(place) in inside else WHOLE
                    if place[1] == 0:
                        continue
                    if begun == LAST_PART and not odd:
                        held = [line]
                        continue
                    if begun == LAST_PART:
                        rows.append((*at, LAST_PART, line))
                        begun = WHOLE
                        continue
                if held:
                    held.append(line)
                    if odd:
                        rows.append((*at, begun, "\n".join(held)))
                        held, begun = [], WHOLE
                elif odd:
                    held = [line]
                elif line.strip():
                    rows.append((*at, WHOLE, line))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names) \
                if rows else pa.RecordBatch.from_arrays([pa.array([], t) for t in kinds], names=names)
            rows.clear()
        leave()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    kinds, names = [pa.string(), pa.int64(), pa.int32(), pa.string()], ["file", "block", "part", "text"]
    parts = found.lines.mapInArrow(assemble, "file string, block bigint, part int, text string")
    if not inside:  # then a record that is still open at the end of a file is its last one
        return parts.select("file", "text")
    # In a block, the rest of an earlier record comes before the start of a new one.
    number = F.sum((F.col("part") == FIRST_PART).cast("int")).over(Window.partitionBy("file").orderBy("block", "part"))
    crossing = parts.where(F.col("part") != WHOLE).withColumn("number", number).groupBy("file", "number").agg(
        F.sort_array(F.collect_list(F.struct("block", "part", "text"))).alias("parts"))
    return parts.where(F.col("part") == WHOLE).select("file", "text").unionByName(
        crossing.select("file", F.array_join(F.col("parts.text"), "\n").alias("text")))


def _in_path(name: str) -> Column:
    """The value of a column that stands in the names of the folders."""
    text = F.regexp_extract("file", f"/{name}=([^/]*)/", 1)
    return F.when(text != "__HIVE_DEFAULT_PARTITION__", F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))))


def parse_records(found: CsvFolder, schema: T.StructType | None) -> DataFrame:
    """The records as rows: each value belongs to the column that its own file's header names.

    Columns that no header names are taken from the names of the folders.  Without a ``schema`` all columns of all
    headers are returned, as the narrowest type that holds every value.  Empty values are NULL."""
    named = list(dict.fromkeys(c for h in found.headers for c in h))
    width = max(map(len, found.headers))
    cells = F.from_csv("text", ", ".join(f"_c{i} string" for i in range(width)),
                       {"escape": found.escape, "multiLine": "true", "mode": "PERMISSIVE"})
    # A generator keeps Spark from parsing a record once for every column.
    rows = csv_records(found).withColumn("text", F.regexp_replace("text", "\r\\z", "")).select("file", F.inline(F.array(cells)))
    if len(found.headers) == 1:
        rows = rows.withColumn("_header", F.array(*map(F.lit, named)))
    else:
        rows = rows.join(found.blocks.where("header is not null").select("file", F.col("header").alias("_header")), "file")
    values = F.array(*[f"_c{i}" for i in range(width)])
    place = lambda c: F.nullif(F.try_element_at(values, F.nullif(F.array_position("_header", F.lit(c)), F.lit(0)).cast("int")), F.lit(""))
    wanted = schema.fieldNames() if schema else named
    text = rows.select(*[(place(c) if c in named else _in_path(c)).alias(c) for c in wanted])
    if schema is None:
        fits = text.agg(*[(F.count(c) == F.count(F.col(f"`{c}`").try_cast(t))).alias(f"{i} {t}") for i, c in enumerate(wanted) for t in _GUESSES]).first()
        types = [next((t for t in _GUESSES if fits[f"{i} {t}"]), "string") for i in range(len(wanted))]
    else:
        types = [f.dataType for f in schema.fields]
    return text.select(*[F.col(f"`{c}`").try_cast(t).alias(c) for c, t in zip(wanted, types, strict=True)])
