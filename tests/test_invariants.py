"""Laws the warehouse keeps whatever the data: row counts, totals, stable keys."""

from pyspark.sql import functions as F

from ledgerline.jobs import warehouse as jobs
from ledgerline.plans.cleaning import clean_messages
from ledgerline.plans.warehouse import build_star
from ledgerline.session import read_table
from tests.conftest import data_dir


def _clean(spark, scale, partitions=None):
    msgs = read_table(spark, data_dir(scale), "sales_messages")
    if partitions:
        msgs = msgs.repartition(partitions)
    return clean_messages(msgs)


def test_fact_keeps_every_message_and_mart_keeps_dated_totals(spark):
    clean = _clean(spark, "sf0.01")
    star = build_star(clean)
    n = read_table(spark, data_dir("sf0.01"), "sales_messages").count()
    assert clean.count() == n and star.fact_sales.count() == n
    dated = star.fact_sales.where(F.col("date_id").isNotNull()).agg(
        F.sum("quantity").alias("q"), F.sum(F.col("sales").cast("decimal(30,4)")).alias("s")
    ).collect()[0]
    mart = star.summary().agg(F.sum("quantity").alias("q"), F.sum(F.col("sales").cast("decimal(30,4)")).alias("s")).collect()[0]
    assert mart.q == dated.q
    assert abs(float(mart.s) - float(dated.s)) < 1e-6 * max(1.0, float(dated.s))
    assert clean.where((F.col("sales") < 0) | (F.col("profit") < 0)).count() == 0


def test_star_has_no_key_or_reference_problems(spark):
    star = build_star(_clean(spark, "odd"))
    assert jobs.star_key_violations(star.tables(), star.summary()).count() == 0
    assert {r.orphan_rows for r in jobs.star_orphans(star.tables()).collect()} == {0}


def test_ids_do_not_depend_on_partitioning(spark):
    a = build_star(_clean(spark, "odd", 1))
    b = build_star(_clean(spark, "odd", 11))
    for name in ["dim_date", "dim_location"]:
        assert sorted(a.tables()[name].collect()) == sorted(b.tables()[name].collect())
    assert sorted(a.summary().select("id", "date_id", "customer_id", "product_id").collect()) == sorted(
        b.summary().select("id", "date_id", "customer_id", "product_id").collect()
    )
