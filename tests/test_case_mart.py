import os

import pytest

from shoal.plans import case_mart, locations
from tests.conftest import assert_same_rows

CASES = [
    (case_mart.build_case_mart, case_mart.BUILD_CASE_MART_SQL),
    (case_mart.build_location_dimension, case_mart.BUILD_LOCATION_DIMENSION_SQL),
    (case_mart.duplicate_key_report, case_mart.DUPLICATE_KEY_REPORT_SQL),
    (case_mart.value_counts, case_mart.VALUE_COUNTS_SQL),
    (case_mart.profile_formats, case_mart.PROFILE_FORMATS_SQL),
    (locations.resolve_locations, locations.RESOLVE_LOCATIONS_SQL),
    (locations.location_crosswalk, locations.LOCATION_CROSSWALK_SQL),
    (locations.repoint_facts, locations.REPOINT_FACTS_SQL),
    (locations.resolve_shared_coordinates, locations.RESOLVE_SHARED_COORDINATES_SQL),
    (locations.standardize_state_codes, locations.STANDARDIZE_STATE_CODES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_mart_matches_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, root), sql, root)


def test_shared_coordinates_edge_cases(spark):
    from shoal.operators.resolution import shared_coordinate_candidates
    rows = [
        (1, 1.0, 2.0), (2, 1.0, 3.0), (3, 4.0, 2.0),  # (1, 2) qualifies without a true duplicate
        (4, 5.0, 7.0), (5, 5.0, 0.0), (6, 9.0, 7.0),  # a zero longitude still shares the latitude
        (7, 8.0, 8.0), (7, 8.0, 8.0),                 # the same id twice is not another id
        (8, None, 2.0), (9, 0.0, 0.0),
    ]
    df = spark.createDataFrame(rows, "id bigint, latitude double, longitude double")
    got = sorted(r["id"] for r in shared_coordinate_candidates(df).collect())
    assert got == [1, 4]
