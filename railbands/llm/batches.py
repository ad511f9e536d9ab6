"""Arrow batches in and out of Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from railbands.session import new_work_dir

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, so clashing or extra columns of the input never matter."""
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as compressed columns, which take much less room than a checkpoint.

    Nothing reads the shuffle files behind the table again, so Spark removes them once it is written."""
    path, conf = new_work_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(REMOVE_SHUFFLES, "false")
    conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(REMOVE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, work: Callable[[Iterator[list]], Iterator[Sequence]],
                columns: dict[str, str] | T.StructType) -> DataFrame:
    """Run ``work`` once per partition.

    ``work`` gets an iterator of batches, each a list with one Arrow array per input column, and yields
    batches, each a sequence with one list or array per output column.  ``columns`` maps output names to
    Spark types, or is the schema of the output.  Rows stream through, so a task holds one batch at a time.
    """
    schema = columns if isinstance(columns, T.StructType) else T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in columns.items()))
    names, types = schema.names, to_arrow_schema(schema).types

    def run(batches):
        for out in work(b.columns for b in batches if b.num_rows):
            arrays = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(out, types, strict=True)]
            if len(arrays[0]):
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    # Columns are known by their place, since some names can't be looked up.
    return df.toDF(*[f"_{i}" for i in range(len(df.columns))]).mapInArrow(run, schema)


def keep_rows(df: DataFrame, text_col: str, judge: Callable[[], Callable[[list], list[bool]]]) -> DataFrame:
    """The rows of ``df`` whose texts are judged True, without a shuffle.

    ``judge`` is called once per partition and returns a function from a batch of texts to one verdict each.
    """
    at = df.columns.index(text_col)

    def work(batches: Iterator[list]) -> Iterator[list]:
        verdicts = judge()
        for arrays in batches:
            keep = pa.array(verdicts(arrays[at].to_pylist()), pa.bool_())
            yield [a.filter(keep) for a in arrays]

    return map_batches(df, work, df.schema)


def whole_runs(batches: Iterator[list]) -> Iterator[list[np.ndarray]]:
    """Batches sorted by their first column, cut anew so that rows with equal keys are never apart."""
    held: list[np.ndarray] = []
    for columns in batches:
        arrays = [c.to_numpy(zero_copy_only=False) for c in columns]
        if held:
            arrays = [np.concatenate(pair) for pair in zip(held, arrays, strict=True)]
        cut = int(np.searchsorted(arrays[0], arrays[0][-1]))
        if cut:
            yield [a[:cut] for a in arrays]
        held = [a[cut:] for a in arrays]
    if held:
        yield held
