"""Random field text cleans the same way in Spark and in the SQL statement of the rules.

The messages are generated for the test.
"""

import datetime
import json
import random
import tempfile

import duckdb

from ledgerline.jobs.warehouse import clean_sales_lines
from ledgerline.plans.cleaning import CLEAN_SALES_LINES_SQL
from ledgerline.schemas import MESSAGE_SCHEMA, SALES_HEADERS
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

PIECES = ["0", "1", "7", "12", "-", "+", ".", "e", "E", " ", "\t", ",", "NaN", "n/a", "/", "2020", "31", "02", "x"]


def _text(rng):
    return "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 6)))


def test_random_fields_clean_alike(spark):
    rng = random.Random(11)
    ts = datetime.datetime(2026, 3, 2)
    rows = []
    for i in range(600):
        obj = {h: _text(rng) for h, _ in SALES_HEADERS if rng.random() < 0.9}
        if rng.random() < 0.1:
            obj["Quantity"] = rng.choice([3, 3.5, -2, 0])
        rows.append(("t", 0, i, ts, None, json.dumps(obj).encode()))
    folder = tempfile.mkdtemp(prefix="random-lines-")
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{folder}/sales_messages.parquet")
    got = rows_of_spark(clean_sales_lines(spark, folder))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sales_messages AS SELECT * FROM read_parquet('{folder}/sales_messages.parquet/*.parquet')")
    assert_same_rows(got, rows_of_duck(con, CLEAN_SALES_LINES_SQL), "random lines")
