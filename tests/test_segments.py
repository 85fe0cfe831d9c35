"""Restaurant segments keep the laws of a grouping around centres."""

from __future__ import annotations

import numpy as np

from forkcast import jobs
from forkcast.plans.flatten import flat_restaurants
from forkcast.plans.regress import CUISINES
from forkcast.plans.segments import restaurant_segments
from forkcast.sources.tables import Tables


def test_segments_lie_around_their_centres(spark, sf001):
    got = {r.business_id: r.segment for r in jobs.restaurant_segments(spark, sf001).collect()}
    rows = flat_restaurants(Tables(spark, sf001).business).select("business_id", "state", "stars", "categories").collect()
    assert len(rows) == len(got) and set(got.values()) == set(range(6))
    states, stars = sorted({r.state for r in rows}), sorted({r.stars for r in rows})
    x = np.array([[r.state == s for s in states] + [r.stars == s for s in stars] + [c in r.categories for c in CUISINES.values()]
                  for r in rows], dtype=float)
    segment = np.array([got[r.business_id] for r in rows])
    centres = np.stack([x[segment == s].mean(0) for s in range(6)])
    distance = ((x[:, None] - centres) ** 2).sum(2)
    nearer = distance.min(1) < distance[np.arange(len(x)), segment] - 1e-9
    assert nearer.mean() <= 0.01
    of_features = {}
    for features, s in zip(map(tuple, x), segment):
        assert of_features.setdefault(features, s) == s
    assert got == {r.business_id: r.segment for r in jobs.restaurant_segments(spark, sf001).collect()}


def test_few_restaurants(spark, sf0001):
    business = Tables(spark, sf0001).business
    assert restaurant_segments(business.where("false")).count() == 0
    some = flat_restaurants(business).limit(3)
    assert restaurant_segments(some).count() == 3
