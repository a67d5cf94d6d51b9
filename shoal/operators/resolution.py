"""Entity resolution for locations: group rows that describe one place, keep the most complete
row of each group, and map removed ids to the kept ones.

Grouping. Rows whose latitude or longitude is NULL, or whose coordinates are both exactly 0,
are not located: each is its own group, keyed by its id. All other rows group on the numeric
pair (latitude, longitude); 0.0 and -0.0 fall together.

Survivor order, best first:

====  ===============================================  =====================================
tier  row has                                          score (highest wins)
====  ===============================================  =====================================
3     combined_key and fips                            fips
2     combined_key, no fips                            trimmed length of combined_key
1     neither, but a state                             trimmed length of state
0     anything else (fips without combined_key too)    -
====  ===============================================  =====================================

A score of 0 or less counts as tier 0. Ties go to the smallest id, so the survivor never depends
on row order or partitioning.

Scale: survivors come from a hash aggregate (``min`` over an ordering struct) with map-side
partial aggregation, so a coordinate holding a large share of the rows is reduced before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.text import trimmed_length

LOCATION_COLUMNS = ["id", "fips", "admin2", "city", "state", "country", "latitude", "longitude", "combined_key"]


def is_located(lat: Column, lon: Column) -> Column:
    """Both coordinates present and not both exactly zero."""
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))


def with_group_key(df: DataFrame, lat: str = "latitude", lon: str = "longitude", id_col: str = "id") -> DataFrame:
    """Add ``_g_lat, _g_lon, _g_id``: the coordinate pair for located rows, the id otherwise."""
    located = is_located(F.col(lat), F.col(lon))
    return df.withColumns({
        "_g_lat": F.when(located, F.col(lat)),
        "_g_lon": F.when(located, F.col(lon)),
        "_g_id": F.when(~located, F.col(id_col)),
    })


GROUP_KEY = ["_g_lat", "_g_lon", "_g_id"]


def survivor_tier_score(combined_key: Column, fips: Column, state: Column) -> tuple[Column, Column]:
    """The (tier, score) of a row; see the module docstring."""
    raw_tier = (
        F.when(combined_key.isNotNull() & fips.isNotNull(), F.lit(3))
        .when(combined_key.isNotNull(), F.lit(2))
        .when(fips.isNull() & state.isNotNull(), F.lit(1))
        .otherwise(F.lit(0))
    )
    raw_score = (
        F.when(raw_tier == 3, fips.cast("bigint"))
        .when(raw_tier == 2, trimmed_length(combined_key).cast("bigint"))
        .when(raw_tier == 1, trimmed_length(state).cast("bigint"))
    )
    positive = F.coalesce(raw_score > 0, F.lit(False))
    tier = F.when(positive, raw_tier).otherwise(F.lit(0))
    score = F.when(positive, raw_score).otherwise(F.lit(0).cast("bigint"))
    return tier, score


def pick_survivors(df: DataFrame, group_key: Sequence[str], columns: Sequence[str] = LOCATION_COLUMNS) -> DataFrame:
    """One row per group: the best row by tier, score and smallest id (full row as last tie-break)."""
    tier, score = survivor_tier_score(F.col("combined_key"), F.col("fips"), F.col("state"))
    row = F.struct(*[F.col(c) for c in columns])
    order = F.struct((-tier).alias("t"), (-score).alias("s"), F.col("id").alias("i"), row.alias("r"))
    best = df.groupBy(*group_key).agg(F.min(order).alias("_best"))
    return best.select(*group_key, *[F.col(f"_best.r.{c}").alias(c) for c in columns])


def crosswalk(rows: DataFrame, survivors: DataFrame, group_key: Sequence[str] = GROUP_KEY) -> DataFrame:
    """``kept_id, rid_id, latitude, longitude`` for every removed id.

    ``rows`` and ``survivors`` both carry the group key. A removed id is one that is not kept
    anywhere; it maps to the survivor of its group (the smallest kept id if it sat in several).
    """
    removed = rows.join(survivors.select("id"), "id", "left_anti")
    kept = survivors.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(group_key)],
                            F.col("id").alias("kept_id"))
    same_group = None
    for i, k in enumerate(group_key):
        test = F.col(k).eqNullSafe(F.col(f"_k{i}"))
        same_group = test if same_group is None else same_group & test
    pairs = removed.join(kept, same_group, "inner").select(
        "kept_id", F.col("id").alias("rid_id"), "latitude", "longitude")
    one = pairs.groupBy("rid_id").agg(F.min(F.struct("kept_id", "latitude", "longitude")).alias("_m"))
    return one.select(F.col("_m.kept_id").alias("kept_id"), "rid_id",
                      F.col("_m.latitude").alias("latitude"), F.col("_m.longitude").alias("longitude"))


def shared_coordinate_candidates(df: DataFrame) -> DataFrame:
    """Rows with non-zero, non-NULL coordinates where another id (in any row of ``df``) shares the
    latitude and another id (maybe a different one) shares the longitude.

    Each coordinate is tested on its own through a per-value id range (two ids differ exactly when
    min(id) < max(id)), so no pairs of rows are ever formed.
    """
    base = df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                    & (F.col("latitude") != 0) & (F.col("longitude") != 0))

    def shared(col: str) -> DataFrame:
        return (df.where(F.col(col).isNotNull()).groupBy(col)
                .agg(F.min("id").alias("a"), F.max("id").alias("b"))
                .where(F.col("a") < F.col("b")).select(col))

    return base.join(shared("latitude"), "latitude", "left_semi").join(shared("longitude"), "longitude", "left_semi")


def apply_patches(df: DataFrame, patches: Sequence[tuple[str, str, str | None]]) -> DataFrame:
    """Exact-match corrections: for each ``(match_state, new_state, new_combined_key)`` rows whose
    state equals ``match_state`` take the new state, and the new combined_key when one is given."""
    if not patches:
        return df
    state, key = F.col("state"), F.col("combined_key")
    new_state, new_key = None, None
    for match, to_state, to_key in patches:
        hit = state == F.lit(match)
        new_state = F.when(hit, F.lit(to_state)) if new_state is None else new_state.when(hit, F.lit(to_state))
        if to_key is not None:
            new_key = F.when(hit, F.lit(to_key)) if new_key is None else new_key.when(hit, F.lit(to_key))
    cols = {"state": new_state.otherwise(state)}
    if new_key is not None:
        cols["combined_key"] = new_key.otherwise(key)
    return df.withColumns(cols)


def dedup_balance(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: ``rows_before, removed, rows_after, expected_after``.

    ``expected_after`` is the number of distinct located coordinate pairs plus the unlocated rows;
    a resolution removed only duplicates when it equals ``rows_after``.
    """
    located = is_located(F.col("latitude"), F.col("longitude"))
    b = before.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_distinct(F.when(located, F.struct("latitude", "longitude"))).alias("_pairs"),
        F.count_if(~located).alias("_unlocated"),
    )
    after_rows = after.agg(F.count(F.lit(1))).scalar()
    return b.select(
        "rows_before",
        (F.col("rows_before") - after_rows).alias("removed"),
        after_rows.alias("rows_after"),
        (F.col("_pairs") + F.col("_unlocated")).alias("expected_after"),
    )
