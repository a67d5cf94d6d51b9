"""Similar apps against all pairs, with authors who reviewed most apps."""

import random

import pytest

from shoal.plans.similar_apps import SIMILAR_APPS_SQL, most_similar, similar_apps
from tests.conftest import assert_same_rows


def all_pairs(rows, top):
    authors = {}
    for app, author in rows:
        if app is not None and author is not None:
            authors.setdefault(app, set()).add(author)
    found = []
    for app, own in authors.items():
        others = [(len(own & theirs) / len(own | theirs), len(own & theirs), other) for other, theirs in authors.items() if other != app and own & theirs]
        others.sort(key=lambda o: (-o[0], -o[1], o[2]))
        found += [(app, rank, other, shared, similarity) for rank, (similarity, shared, other) in enumerate(others[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("busy_author_apps", [1, 6, 1000])
def test_matches_all_pairs_whatever_counts_as_busy(spark, busy_author_apps):
    rng = random.Random(busy_author_apps)
    apps = [f"app{i}" for i in range(70)]
    rows = [(app, author) for author, share in [("everywhere", 0.9), ("often", 0.4), ("also", 0.3)] for app in apps if rng.random() < share]
    rows += [(rng.choice(apps), f"author{rng.randrange(60)}") for _ in range(150)]
    rows += rows[:20] + [(None, "often"), ("app1", None), ("alone", "hermit")]
    got = most_similar(spark.createDataFrame(rows, "app_id string, author string").selectExpr("*", "1 AS rank"), 4, busy_author_apps)
    assert sorted(map(tuple, got.collect())) == all_pairs(rows, 4)


def test_no_reviews(spark):
    assert most_similar(spark.createDataFrame([], "app_id string, author string")).collect() == []


def test_app_store(spark, sf001):
    assert_same_rows(similar_apps(spark, sf001), SIMILAR_APPS_SQL, sf001)
