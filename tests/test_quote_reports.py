"""Offers, audit, booking and scraper reports against SQL over the same tables."""

import pytest

from railbands.plans import quote_reports as reports
from tests.conftest import assert_same_rows, duck

CASES = {
    reports.find_cheapest_offers: reports.FIND_CHEAPEST_OFFERS_SQL,
    reports.scraper_report: reports.SCRAPER_REPORT_SQL,
    reports.audit_quotes: reports.AUDIT_QUOTES_SQL,
    reports.price_by_days_ahead: reports.PRICE_BY_DAYS_AHEAD_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("report", CASES, ids=lambda r: r.__name__)
def test_report_equals_sql(spark, data_root, folder, report):
    assert_same_rows(report(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), CASES[report])
