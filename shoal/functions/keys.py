"""Stable identifiers derived from data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(text: Column) -> Column:
    """A stable, positive 60-bit id of a text: the first 15 hex digits of its MD5, as bigint.

    The same text always gives the same id on any executor and in any run; NULL gives NULL.
    """
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def location_key(fips: Column, admin2: Column, state: Column, country: Column) -> Column:
    """The natural-key text that identifies a report location.

    * no state: the country;
    * a country other than 'US': state followed by country;
    * 'US': whichever of fips, county (admin2), state and country are present, in that order.

    Parts are joined with no separator, and a NULL country gives NULL.
    """
    us_parts = F.concat_ws("", fips.cast("string"), admin2, state, country)
    return (
        F.when(country.isNull(), F.lit(None).cast("string"))
        .when(state.isNull(), country)
        .when(country != F.lit("US"), F.concat(state, country))
        .otherwise(us_parts)
    )
