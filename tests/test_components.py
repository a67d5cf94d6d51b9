import random

import pytest

from shoal.operators.components import connected_components


def brute(edges):
    label = {n: n for e in edges for n in e if None not in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a is not None and b is not None and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


@pytest.mark.parametrize("edges", [
    [], [(3, 3)], [(2, 2), (7, 2), (7, 7)], [(None, 1), (2, 5), (5, 2), (2, 5)], [(i, i + 1) for i in range(60)], [(1, i) for i in range(2, 80)],
    [(100 - i, i) for i in range(40)] + [(7, 8)],
    [(random.Random(i).randrange(90), random.Random(i + 999).randrange(90)) for i in range(60)]])
def test_matches_brute_force(spark, edges):
    got = connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert len(got) == len({r[0] for r in got})
    assert dict(map(tuple, got)) == brute(edges)
