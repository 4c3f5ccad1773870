"""Warehouse queries agree with their SQL statements over the raw tables."""

import pytest

from ledgerline.jobs import warehouse as jobs
from ledgerline.plans import cleaning, warehouse
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck

CASES = [
    (jobs.decode_sales_messages, cleaning.DECODE_SALES_MESSAGES_SQL),
    (jobs.clean_sales_lines, cleaning.CLEAN_SALES_LINES_SQL),
    (jobs.build_dim_date, warehouse.DIM_DATE_SQL),
    (jobs.build_dim_product, warehouse.DIM_PRODUCT_SQL),
    (jobs.build_dim_customer, warehouse.DIM_CUSTOMER_SQL),
    (jobs.build_dim_order, warehouse.DIM_ORDER_SQL),
    (jobs.build_dim_location, warehouse.DIM_LOCATION_SQL),
    (jobs.build_fact_sales, warehouse.FACT_SALES_SQL),
    (jobs.refresh_sales_summary, warehouse.SALES_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    got = rows_of_spark(job(spark, data_dir(scale)))
    want = rows_of_duck(duck(scale), sql)
    assert_same_rows(got, want, job.__name__)
