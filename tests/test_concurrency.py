"""Meeting intervals against a comparison of all pairs, with long and short ones."""

import datetime as dt
import random

from tidemark.operators.concurrency import add_concurrency

SCHEMA = "id bigint, truck string, a timestamp_ntz, b timestamp_ntz"


def test_meetings_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(8)
    day, rows = dt.datetime(2023, 3, 25, 22), []
    for i in range(600):
        start = day + dt.timedelta(minutes=pick.randint(0, 600), microseconds=pick.choice([0, 1]))
        last = pick.choice([1, 5, 15, 60, 61, 200, 3000])
        rows.append((i, pick.choice(["x", "x", "x", "y", None]), start,
                     start + dt.timedelta(minutes=last)))
    for width in (60, 7):
        got = add_concurrency(spark.createDataFrame(rows, SCHEMA).repartition(5), "id", "truck",
                              "a", "b", "others", "peak", width)
        found = {r.id: (r.others, r.peak) for r in got.collect()}
        for i, truck, a, b in rows:
            same = [r for r in rows if r[1] == truck and r[2] < b and r[3] > a]
            peak = max(sum(r[2] <= s[2] < r[3] for r in same) for s in same if s[2] >= a or s[0] == i)
            assert found[i] == (len(same) - 1, max(peak, sum(r[2] <= a < r[3] for r in same)))
    assert add_concurrency(got.select("id", "truck", "a", "b").limit(0), "id", "truck", "a", "b",
                           "others", "peak").count() == 0
