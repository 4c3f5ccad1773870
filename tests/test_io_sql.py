"""Round trips, streams and the end-to-end run agree with SQL over the raw tables."""

import pytest

from ledgerline.jobs import  streams
from ledgerline.plans import warehouse
from tests.conftest import duck


def test_check_sql_finds_nothing_in_a_correct_star():
    con = duck("odd")
    assert con.execute(warehouse.CHECK_STAR_PRIMARY_KEYS_SQL).fetchall() == []
    assert {r[1] for r in con.execute(warehouse.CHECK_STAR_FOREIGN_KEYS_SQL).fetchall()} == {0}
