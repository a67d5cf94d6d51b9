import pytest

from shoal.plans import seasonal
from tests.conftest import assert_same_rows, plan_text

CASES = [
    (seasonal.top_mean_ratio, seasonal.TOP_MEAN_RATIO_SQL),
    (seasonal.top_mean_by_point, seasonal.TOP_MEAN_BY_POINT_SQL),
    (seasonal.top_peaks, seasonal.TOP_PEAKS_SQL),
    (seasonal.compare_peaks, seasonal.COMPARE_PEAKS_SQL),
    (seasonal.low_ratio_since, seasonal.LOW_RATIO_SINCE_SQL),
    (seasonal.low_mean_rate, seasonal.LOW_MEAN_RATE_SQL),
    (seasonal.low_mean_no_deaths, seasonal.LOW_MEAN_NO_DEATHS_SQL),
    (seasonal.low_mean_ratio, seasonal.LOW_MEAN_RATIO_SQL),
    (seasonal.top_mean_since, seasonal.TOP_MEAN_SINCE_SQL),
    (seasonal.top_two_means, seasonal.TOP_TWO_MEANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_seasonal_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001, ordered=True)


def test_season_filter_reaches_scan(spark, sf001):
    plan = plan_text(seasonal.top_peaks(spark, sf001))
    assert "PushedFilters" in plan and "StringStartsWith" in plan
