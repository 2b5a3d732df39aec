"""Consecutive ids follow the global order and continue after the start value."""

from __future__ import annotations

import random

from wayline.operators.ids import assign_consecutive_ids


def test_ids_match_sorted_order(spark):
    rnd = random.Random(11)
    rows = []
    for a in range(12):
        for m in range(rnd.randint(0, 6)):
            for p in rnd.sample(range(40), rnd.randint(1, 8)):
                rows.append((f"arch{a:02d}", f"m/{rnd.choice('xyz')}{m}.json", p))
    rows = list(dict.fromkeys(rows))
    df = spark.createDataFrame(rows, "archive_path string, member_path string, entry_pos int")
    got = assign_consecutive_ids(df.repartition(5), ["archive_path", "member_path"],
                                 "entry_pos", 101).collect()
    by_key = {(r.archive_path, r.member_path, r.entry_pos): r.id for r in got}
    expected = {k: 101 + i for i, k in enumerate(sorted(rows))}
    assert by_key == expected
