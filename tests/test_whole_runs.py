"""Runs over several models and over delivered files, checked against the jobs they are built on."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from railbands.plans import  price_models
from railbands.sources.tables import read_quotes, read_table


def test_requests_need_their_categories_only(spark, small_dir):
    scorer = price_models.saved_request_scorer(spark, read_quotes(spark, small_dir))
    requests = read_table(spark, small_dir, "quote_requests").where("vehicle_class IS NOT NULL AND origin <> 'NOVA ESTRELA'")
    for duration in (None, math.nan):
        odd = requests.withColumn("duration", F.lit(duration).cast("double"))
        known = price_models.score_requests(scorer, requests).where("prediction IS NOT NULL").count()
        assert price_models.score_requests(scorer, odd).where("prediction IS NOT NULL").count() == known > 0
