"""Parsing the mixed time text of daily case reports.

Report files write ``last_update`` in several shapes. Accepted shapes:

* ``yyyy-MM-dd HH:mm:ss`` - wall-clock time, kept as is;
* the same followed by ``+HH`` or ``+HH:MM`` - an instant, shifted to UTC wall-clock time;
* ``M/d/yy H:mm`` - two-digit years 00-68 are 20yy, 69-99 are 19yy;
* ``M/d/yyyy H:mm``.

Anything else (ISO text with a ``T``, a bare date, NULL) has no time. Shapes are told apart by
cheap character tests, as ``time_shape`` names them; each shape then has one strict parser
(``try_to_timestamp``), so malformed text yields NULL instead of failing the job. Parsing goes
through an instant in the session time zone, which ``shoal.session.prepare`` pins to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DASH = "yyyy-MM-dd HH:mm:ss"
_OFFSET_SHORT = "yyyy-MM-dd HH:mm:ssX"
_OFFSET_LONG = "yyyy-MM-dd HH:mm:ssXXX"
_SLASH_2 = "M/d/yy H:mm"
_SLASH_4 = "M/d/yyyy H:mm"


def _has(col: Column, text: str) -> Column:
    return F.instr(col, text) > 0


def _year_digits(col: Column) -> Column:
    """Length of the year in 'M/d/y...' text: the piece after the last '/' before the first blank."""
    return F.length(F.substring_index(F.substring_index(col, " ", 1), "/", -1))


def _wall(col: Column, fmt: str) -> Column:
    return F.try_to_timestamp(col, F.lit(fmt)).cast("timestamp_ntz")


def time_shape(col: Column) -> Column:
    """Name the text shape of a time value; NULL for NULL.

    First match wins: 'dash_offset' (holds '-', a blank and '+'), 'dash' ('-' and a blank),
    'slash_2' / 'slash_4' ('/' with a 2- or 4-digit year before the first blank), 'iso_t'
    ('-' and 'T'), else 'other'.
    """
    dash_blank = _has(col, "-") & _has(col, " ")
    slash = _has(col, "/")
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(dash_blank & _has(col, "+"), F.lit("dash_offset"))
        .when(dash_blank, F.lit("dash"))
        .when(slash & (_year_digits(col) == 2), F.lit("slash_2"))
        .when(slash & (_year_digits(col) == 4), F.lit("slash_4"))
        .when(_has(col, "-") & _has(col, "T"), F.lit("iso_t"))
        .otherwise(F.lit("other"))
    )


def parse_report_time(col: Column) -> Column:
    """Parse report time text into ``timestamp_ntz`` (UTC wall clock); unaccepted text gives NULL."""
    dash_blank = _has(col, "-") & _has(col, " ")
    slash = _has(col, "/")
    two_digit = _wall(col, _SLASH_2)
    # 'yy' reads 00-99 as 2000-2099; years 69-99 belong to the previous century.
    two_digit = F.when(F.year(two_digit) >= 2069, two_digit - F.make_ym_interval(F.lit(100), F.lit(0))) \
        .otherwise(two_digit)
    # The short pattern also reads +HHMM, which is not an accepted offset.
    hours_only = F.length(F.substring_index(col, "+", -1)) == 2
    return (
        F.when(dash_blank & _has(col, "+"), F.when(hours_only, _wall(col, _OFFSET_SHORT)).otherwise(_wall(col, _OFFSET_LONG)))
        .when(dash_blank, _wall(col, _DASH))
        .when(slash & (_year_digits(col) == 2), two_digit)
        .when(slash & (_year_digits(col) == 4), _wall(col, _SLASH_4))
    )
