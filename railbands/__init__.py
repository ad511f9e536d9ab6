"""railbands: price-band preparation and classification of scraped rail ticket quotes on Spark.

The package turns a table of scraped ticket quotes into a cleaned, reproducibly sampled working set,
profiles it, encodes it into category ids, equal-frequency price bands and duration deciles, and trains,
scores and compares five classifiers that predict the price band of a trip.  Every operator is a
``DataFrame -> DataFrame`` function that leaves planning to Spark; fitted state lives in standard
``pyspark.ml`` stages so it can be saved, loaded and reused on new rows or on a stream.

Layout:

* ``functions``  column expressions (keyed hashing, strict time parsing, value text, band counting)
* ``operators``  table operators (filters, sampling, exact quantiles, numbering, profiling, histograms,
  correlation, upserts)
* ``sources``    readers and writers (tables, CSV, delivered CSV lines, metrics, models)
* ``models``     encoders, feature vectors, classifiers and evaluation
* ``plans``      whole jobs, each a function of ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the cleaning, counting, scoring and ingestion jobs
"""

__version__ = "0.1.0"
