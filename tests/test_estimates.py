"""Estimates stay within their stated error of the exact answers."""

import math

import pytest

from ledgerline.jobs import reports as jobs
from ledgerline.plans import cleaning
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, scale):
    got = {r.market: r.customers for r in jobs.approx_distinct_customers_by_market(spark, data_dir(scale)).collect()}
    exact = dict(duck(scale).execute(
        cleaning.CLEAN_LINES_CTE + "SELECT market, count(DISTINCT customer_id) FROM clean GROUP BY market"
    ).fetchall())
    assert got.keys() == exact.keys()
    for market, n in exact.items():
        assert abs(got[market] - n) <= 0.05 * n, (market, got[market], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, scale):
    got = {r.category: r for r in jobs.approx_sales_quantiles_by_category(spark, data_dir(scale)).collect()}
    con = duck(scale)
    values = {}
    for cat, sales in con.execute(cleaning.CLEAN_LINES_CTE + "SELECT category, list(sales ORDER BY sales) FROM clean GROUP BY category").fetchall():
        values[cat] = sales
    assert got.keys() == values.keys()
    for cat, sales in values.items():
        n = len(sales)
        assert got[cat].lines == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = getattr(got[cat], name)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(sales) if s == v]
            assert ranks, (cat, name, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (cat, name, v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_customers_bounds(spark, scale):
    got = {r.customer_id: r.est_lines for r in jobs.approx_heavy_customers(spark, data_dir(scale)).collect()}
    con = duck(scale)
    counts = dict(con.execute(cleaning.CLEAN_LINES_CTE + "SELECT customer_id, count(*) FROM clean GROUP BY 1").fetchall())
    total = sum(counts.values())
    for cust, n in counts.items():
        if n >= 0.01 * total:
            assert cust in got
        if n < 0.005 * total:
            assert cust not in got
    for cust, est in got.items():
        assert abs(est - counts[cust]) <= 0.001 * total
