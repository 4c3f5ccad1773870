"""Normalised-store queries agree with their SQL statements."""

import pytest

from ledgerline.jobs import normalized as jobs
from ledgerline.plans import normalize
from ledgerline.session import read_table
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck

CASES = [
    (jobs.normalize_customers, normalize.NORMALIZE_CUSTOMERS_SQL),
    (jobs.normalize_customer_locations, normalize.NORMALIZE_CUSTOMER_LOCATIONS_SQL),
    (jobs.normalize_products, normalize.NORMALIZE_PRODUCTS_SQL),
    (jobs.normalize_orders, normalize.NORMALIZE_ORDERS_SQL),
    (jobs.normalize_order_details, normalize.NORMALIZE_ORDER_DETAILS_SQL),
    (jobs.check_normalized_keys, normalize.CHECK_NORMALIZED_KEYS_SQL),
    (jobs.check_normalized_foreign_keys, normalize.CHECK_NORMALIZED_FOREIGN_KEYS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    got = rows_of_spark(job(spark, data_dir(scale)))
    want = rows_of_duck(duck(scale), sql)
    assert_same_rows(got, want, job.__name__)


def test_store_load_appends_and_counts(spark):
    d = data_dir("sf0.001")
    first = dict(jobs.normalized_store_load(spark, d).collect())
    con = duck("sf0.001")
    for table, sql in [("Customers", normalize.NORMALIZE_CUSTOMERS_SQL),
                       ("Order_Details", normalize.NORMALIZE_ORDER_DETAILS_SQL)]:
        assert first[table] == len(con.execute(sql).fetchall())
    before = spark.table("store.customers").count()
    assert before >= first["Customers"]
    jobs.normalized_store_load(spark, d)
    assert spark.table("store.customers").count() == before + first["Customers"]


@pytest.mark.parametrize("scale", ["odd"])
def test_one_pass_equals_separate_tables(spark, scale):
    raw = read_table(spark, data_dir(scale), "order_lines")
    combined = normalize.all_tables_at_once(raw)
    for table, columns in normalize.TABLES.items():
        names = [c for c, _ in columns]
        got = rows_of_spark(combined.where(f"table_name = '{table}'").select(*names))
        assert_same_rows(got, rows_of_spark(normalize.normalized_table(raw, table)), table)
