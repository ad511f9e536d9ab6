"""Feature vectors: one-hot blocks of the integer codes, concatenated.

A block's width is the largest code seen when fitting, and the largest code sets no slot (Spark's
``dropLast``).  A code that is missing or larger than the width (a category unseen when fitting) also
sets no slot, so new rows can always be scored.  The vectors are sparse and built by JVM-side stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_feature_vectors(rows: DataFrame, cols: Sequence[str], out: str = "features") -> PipelineModel:
    """Fit the one-hot widths on ``rows`` and return a model that adds the vector column ``out``."""
    cols = list(cols)
    encoder = OneHotEncoder(inputCols=cols, outputCols=[f"_{c}_vec" for c in cols], dropLast=True,
                            handleInvalid="error").fit(rows)
    widths = [int(n) - 1 for n in encoder.categorySizes]
    clamp = ", ".join(
        f"LEAST(COALESCE(CAST(`{c}` AS INT), {w}), {w}) AS `_{c}_slot`" for c, w in zip(cols, widths))
    clamp_stage = SQLTransformer(statement=f"SELECT *, {clamp} FROM __THIS__")
    encoder.setInputCols([f"_{c}_slot" for c in cols])
    assemble = VectorAssembler(inputCols=[f"_{c}_vec" for c in cols], outputCol=out)
    drop = ", ".join([f"`_{c}_slot`" for c in cols] + [f"`_{c}_vec`" for c in cols])
    tidy = SQLTransformer(statement=f"SELECT * EXCEPT ({drop}) FROM __THIS__")
    return PipelineModel(stages=[clamp_stage, encoder, assemble, tidy])


def block_widths(model: PipelineModel) -> list[int]:
    return [int(n) - 1 for n in model.stages[1].categorySizes]


def vector_slots(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace vector column ``col`` by ``slots`` (the set slot numbers, ascending) and ``size``.

    A sparse vector holds its slot numbers already; only the dense ones, which Spark uses for short vectors,
    are searched for them."""
    vector = F.unwrap_udt(col)
    values = vector["values"]
    dense = F.filter(F.transform(values, lambda v, i: F.when(v != 0, i)), lambda i: i.isNotNull())
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.coalesce(vector["indices"], dense).alias("slots"),
                     F.coalesce(vector["size"], F.size(values)).alias("size"))
