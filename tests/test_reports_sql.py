"""Report queries agree with their SQL statements over the raw tables."""

import pytest

from ledgerline.jobs import reports as jobs
from ledgerline.plans import reports
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck

CASES = [
    (jobs.dedupe_resent_lines, reports.DEDUPE_RESENT_LINES_SQL),
    (jobs.deduplicated_sales_summary, reports.DEDUPLICATED_SALES_SUMMARY_SQL),
    (jobs.monthly_category_sales, reports.MONTHLY_CATEGORY_SALES_SQL),
    (jobs.market_region_sales, reports.MARKET_REGION_SALES_SQL),
    (jobs.top_products_by_sales, reports.TOP_PRODUCTS_BY_SALES_SQL),
    (jobs.customer_lifetime_totals, reports.CUSTOMER_LIFETIME_TOTALS_SQL),
    (jobs.ship_delay_by_mode, reports.SHIP_DELAY_BY_MODE_SQL),
    (jobs.sales_by_segment_year, reports.SALES_BY_SEGMENT_YEAR_SQL),
    (jobs.late_message_report, reports.LATE_MESSAGE_REPORT_SQL),
    (jobs.attribute_conflicts_report, reports.ATTRIBUTE_CONFLICTS_REPORT_SQL),
    (jobs.sales_line_quality_report, reports.SALES_LINE_QUALITY_REPORT_SQL),
    (jobs.cleaning_adjustments_report, reports.CLEANING_ADJUSTMENTS_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    got = rows_of_spark(job(spark, data_dir(scale)))
    want = rows_of_duck(duck(scale), sql)
    assert_same_rows(got, want, job.__name__)
