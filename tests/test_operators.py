"""Generic operators against brute-force answers on small built rows."""

import random
from collections import Counter
import tempfile

from pyspark.sql import functions as F

from ledgerline.operators.checks import key_violations, orphan_count
from ledgerline.__main__ import main
from ledgerline.operators.latest import latest_per_key
from ledgerline.plans.reports import customer_lifetime_totals, heavy_customers
from ledgerline.session import scale_conf
from tests.conftest import data_dir


def _brute_latest(rows, key_idx, order_idx, value_idx):
    def sort_key(r):
        # Descending with nulls last: a null ranks below every value.
        return tuple((r[i] is not None, r[i] if r[i] is not None else 0) for i in order_idx + value_idx)

    best = {}
    for r in rows:
        k = r[key_idx]
        if k not in best or sort_key(r) > sort_key(best[k]):
            best[k] = r
    return {k: tuple(r[i] for i in value_idx) for k, r in best.items()}


def test_latest_per_key_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(2000):
        rows.append((
            rng.choice(["a", "b", "c", None, "hot"] + ["hot"] * 5),
            rng.choice([None, 1, 2, 3]),
            rng.choice([None, 10, 20]),
            rng.choice([None, "x", "y", "z"]),
        ))
    df = spark.createDataFrame(rows, "k string, d int, r int, v string").repartition(7)
    got = {row.k: (row.v,) for row in latest_per_key(df, "k", ["d", "r"], ["v"]).collect()}
    assert got == _brute_latest(rows, 0, [1, 2], [3])


def test_latest_per_key_ignores_partitioning(spark):
    rows = [(i % 5, i % 3, i, f"v{i % 4}") for i in range(500)]
    df = spark.createDataFrame(rows, "k int, d int, r int, v string")
    a = sorted(latest_per_key(df.repartition(1), "k", ["d", "r"], ["v"]).collect())
    b = sorted(latest_per_key(df.repartition(13, "v"), "k", ["d", "r"], ["v"]).collect())
    assert a == b


def test_key_violations_and_orphans(spark):
    parent = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    bad = {(r.key_value, r.row_count) for r in key_violations(parent, "p", "k").collect()}
    assert bad == {("a", 2), (None, 1)}
    child = spark.createDataFrame([("a",), ("c",), ("c",), (None,)], "k string")
    r = orphan_count(child, "k", parent, "k", "k->p").collect()[0]
    assert (r.reference, r.orphan_rows) == ("k->p", 2)
    none = orphan_count(child.where(F.col("k") == "a"), "k", parent, "k", "x").collect()[0]
    assert none.orphan_rows == 0


def test_scale_settings_grow_with_the_input():
    small, large = scale_conf(1 << 30), scale_conf(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 8
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20) + 1
    for conf in (small, large):
        assert conf["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")


def test_command_line_runs_a_job_into_parquet(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    assert main(["parquet_row_count", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).collect()[0].row_count == spark.read.parquet(
        f"{data_dir('sf0.001')}/sales_messages.parquet"
    ).count()


def test_hot_customer_holding_a_third_of_lines(spark):
    # Made-up lines: one customer holds a third of them.
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        cust = "HOT" if i % 3 == 0 else f"C{rng.randint(0, 400)}"
        rows.append((cust, f"O{i // 2}", 1, 1.5, 0.5, None))
    df = spark.createDataFrame(rows, "customer_id string, order_id string, quantity int, sales double, profit double, order_date date")
    counts = Counter(r[0] for r in rows)
    heavy = {r.customer_id: r.est_lines for r in heavy_customers(df.repartition(16)).collect()}
    assert heavy["HOT"] == counts["HOT"]
    assert all(counts[c] >= 0.005 * len(rows) for c in heavy)
    hot = [r for r in customer_lifetime_totals(df.repartition(16)).collect() if r.customer_id == "HOT"][0]
    assert hot.lines == counts["HOT"]
    assert hot.orders == len({r[1] for r in rows if r[0] == "HOT"})
