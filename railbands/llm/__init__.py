"""Preparation of language-model training text: scoring, de-duplication, redaction, packing and archiving.

Every operator takes a DataFrame and returns a DataFrame; the functions of ``(spark, data_dir)`` apply an
operator with production settings to a folder of tables.  Per-row code runs in Arrow batches inside Spark
tasks; the package travels to the Python workers by value, so executors need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
