"""Items offered to buyers, against a count of every candidate."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import permutations

from storepulse.operators import sales as sal


def _expected(baskets, top=10):
    """(user, rank, item) to score, straight from the definition."""
    orders, has, both = defaultdict(set), defaultdict(set), defaultdict(int)
    for order, user, item in baskets:
        orders[order].add(item)
        has[user].add(item)
    of = {item: sum(item in held for held in orders.values()) for _, _, item in baskets}
    for held in orders.values():
        for pair in permutations(held, 2):
            both[pair] += 1
    out = {}
    for user, items in has.items():
        scores = defaultdict(float)
        for (a, b), n in both.items():
            if a in items and b not in items:
                scores[b] += n / math.sqrt(of[a] * of[b])
        best = sorted((-round(score, 6), item) for item, score in scores.items())[:top]
        out |= {(user, rank, item): -score for rank, (score, item) in enumerate(best, 1)}
    return out


def test_candidates_are_scored_in_place_and_match_the_definition(spark):
    draw = random.Random(3)
    baskets = [(str(order), str(order % 17), str(int(40 * draw.random() ** 2))) for order in range(60) for _ in range(4)]
    sales = spark.createDataFrame(baskets + [("99", None, "1"), ("99", "3", None)], "order_id string, user_id string, sku_id string")
    pairs = sal.bought_together(spark.createDataFrame(baskets, "order_id string, user_id string, sku_id string"))
    want = _expected(baskets)
    for sizes in ({}, {"buyer_rows": 30, "tie_rows": 100}):
        offers = sal.buyer_recommendations(sales, pairs, **sizes)
        got = {(r["user_id"], r["rank"], r["item_id"]): r["score"] for r in offers.collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[key] - want[key]) < 2e-6 for key in want)
    # Only the best of each buyer are shuffled, not every buyer with every candidate.
    assert "FlatMapCoGroupsInPandas" in offers._jdf.queryExecution().optimizedPlan().toString()
