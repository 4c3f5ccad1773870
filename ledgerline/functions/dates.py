"""Strict day-month-year date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day_month_year(c: Column, sep: str) -> Column:
    """Text ``d{sep}M{sep}yyyy`` as a date, else null.

    Day and month take one or two digits, the year exactly four.  Impossible
    dates such as 31-2-2020 are null.  The text is not trimmed.
    """
    pattern = rf"^[0-9]{{1,2}}[{sep}][0-9]{{1,2}}[{sep}][0-9]{{4}}\z"
    return F.when(c.rlike(pattern), F.try_to_date(c, f"d{sep}M{sep}yyyy"))


def day_number(c: Column) -> Column:
    """``yyyymmdd`` of a date as an integer, null for a null date."""
    return F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)


def parse_date_any(c: Column, patterns: list[tuple[str, str]]) -> Column:
    """The first of several strict forms that parses.

    ``patterns`` lists ``(kind, sep)`` pairs: kind ``dmy`` is day-month-year
    as in :func:`parse_day_month_year`, ``ymd`` is ``yyyy{sep}MM{sep}dd``.
    """
    parsed = []
    for kind, sep in patterns:
        if kind == "dmy":
            parsed.append(parse_day_month_year(c, sep))
        elif kind == "ymd":
            pattern = rf"^[0-9]{{4}}[{sep}][0-9]{{2}}[{sep}][0-9]{{2}}\z"
            parsed.append(F.when(c.rlike(pattern), F.try_to_date(c, f"yyyy{sep}MM{sep}dd")))
        else:
            raise ValueError(f"unknown date form: {kind}")
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)
