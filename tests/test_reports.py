import os
from collections import defaultdict

import brute
from stridegrid.plans import movement


def test_top_rainy_days_against_row_by_row(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    _, envs, _, hist = brute.score(base)
    by_day = defaultdict(list)
    for r in envs.values():
        if r["reason"] is None and r["type"] == "weather":
            by_day[r["ts"].date()].append(r["multiplier"])
    rainy = {d for d, v in by_day.items() if sum(v) / len(v) < 1.0}
    steps, days = defaultdict(int), defaultdict(set)
    for h in hist.values():
        if h["ts"].date() in rainy:
            steps[h["player_id"]] += h["steps_delta"]
            days[h["player_id"]].add(h["ts"].date())
    expected = sorted(steps, key=lambda p: (-steps[p], p))[:10]
    got = movement.top_rainy_days(spark, base).orderBy("rank").collect()
    assert [r["player_id"] for r in got] == expected
    assert [r["steps_rainy"] for r in got] == [steps[p] for p in expected]
    assert [r["rainy_days_active"] for r in got] == [len(days[p]) for p in expected]
