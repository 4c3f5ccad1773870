"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import re

from ledgerline.jobs import reports, warehouse
from ledgerline.operators.checks import orphan_count
from ledgerline.plans import warehouse as star
from ledgerline.plans.reports import line_quality_report
from ledgerline.session import read_table
from tests.conftest import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_fact_is_map_only(spark):
    plan = _plan(star.fact_sales(warehouse.clean_sales_lines(spark, data_dir("sf0.001"))))
    assert "Exchange" not in plan


def test_each_scan_parses_messages_once_and_reads_only_the_value(spark):
    plan = _plan(reports.monthly_category_sales(spark, data_dir("sf0.001")))
    scans = [re.sub(r"#\d+L?", "", cols) for cols in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]
    assert scans and all(cols == "msg_value" for cols in scans)
    assert plan.count("from_json(") == len(scans)


def test_latest_line_is_combined_before_the_shuffle(spark):
    plan = _plan(star.dim_customer(warehouse.clean_sales_lines(spark, data_dir("sf0.001"))))
    assert "partial_max" in plan


def test_profile_is_one_global_aggregate(spark):
    plan = _plan(line_quality_report(read_table(spark, data_dir("sf0.001"), "order_lines")))
    exchanges = re.findall(r"Exchange (\w+)", plan)
    assert exchanges == ["SinglePartition"]


def test_reference_check_counts_child_keys_before_a_shuffled_anti_join(spark):
    # With a parent too large to broadcast, the child side is counted per
    # key before it is shuffled to the join.
    clean = warehouse.clean_sales_lines(spark, data_dir("sf0.001"))
    built = star.build_star(clean)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(orphan_count(built.fact_sales, "customer_id", built.dim_customer, "customer_id", "c"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    child_side = plan[plan.index("LeftAnti"):]
    assert child_side.index("partial_count") < child_side.index("Generate")
