"""Seasons of the daily report files, read from the date in each file name.

Files are named ``MM-DD-YYYY.csv``. The six staging periods are:

=============  ===========================
winter2020     January - February 2020
spring2020     March - May 2020
summer2020     June - August 2020
fall2020       September - November 2020
winter2021     December 2020 - February 2021
spring2021     March - April 2021
=============  ===========================

Season tests are written as prefix/suffix tests on the file name, which Spark pushes into the
Parquet scan, so a query over one season skips row groups of other files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period name -> the (year, month) pairs of the files it holds.
PERIODS: dict[str, tuple[tuple[int, int], ...]] = {
    "winter2020": ((2020, 1), (2020, 2)),
    "spring2020": ((2020, 3), (2020, 4), (2020, 5)),
    "summer2020": ((2020, 6), (2020, 7), (2020, 8)),
    "fall2020": ((2020, 9), (2020, 10), (2020, 11)),
    "winter2021": ((2020, 12), (2021, 1), (2021, 2)),
    "spring2021": ((2021, 3), (2021, 4)),
}


def _month_test(file_name: Column, year: int, month: int) -> Column:
    return file_name.startswith(f"{month:02d}-") & file_name.endswith(f"-{year}.csv")


def in_periods(file_name: Column, periods: Iterable[str]) -> Column:
    """TRUE when the file name's date falls in one of ``periods``."""
    test = F.lit(False)
    for name in periods:
        for year, month in PERIODS[name]:
            test = test | _month_test(file_name, year, month)
    return test


def period_of(file_name: Column) -> Column:
    """The period name of a file, or NULL when its date lies outside all six periods."""
    expr = None
    for name, months in PERIODS.items():
        for year, month in months:
            cond = _month_test(file_name, year, month)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def file_date(file_name: Column) -> Column:
    """The date written in a ``MM-DD-YYYY.csv`` file name."""
    return F.try_to_date(F.substring(file_name, 1, 10), "MM-dd-yyyy")
