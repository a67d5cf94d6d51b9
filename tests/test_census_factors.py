import os

import pytest

from shoal.plans.census_factors import CENSUS_FACTORS_SQL, rank_census_factors, rank_correlations
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same_rows(rank_census_factors(spark, root), CENSUS_FACTORS_SQL, root)


def test_worked_out_ranks(spark):
    shares = spark.createDataFrame([(s, "p", 1, "a", x) for s, x in zip("wxyz", (1.0, 2.0, 2.0, 4.0))] + [("w", "p", 2, "b", 5.0), ("v", "p", 1, "a", 9.0)],
                                   "state string, profile string, line_no int, label string, percent double")
    rates = spark.createDataFrame([("w", 0.1, 0.5), ("x", 0.2, 0.5), ("y", 0.3, 0.5), ("z", 0.4, 0.5)], "state string, case_rate double, death_rate double")
    found = {r["line_no"]: tuple(r)[3:] for r in rank_correlations(shares, rates).collect()}
    # Ranks 1, 2.5, 2.5, 4 against 1, 2, 3, 4.
    assert found == {1: (4, pytest.approx(4.5 / (4.5 * 5) ** 0.5), None), 2: (1, None, None)}
