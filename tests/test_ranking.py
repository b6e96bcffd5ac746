"""Places and ranks over all rows agree with a plain sort, also where equal values meet the edge of a task."""

import random

from pyspark.sql import functions as F

from spendlens.operators.ranking import dense_ranks, positions


def test_positions_have_no_gap(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 7).alias("k"), F.lit(1).alias("position"))
    placed = positions(rows.drop("position"), [F.desc("k"), F.col("id")]).collect()
    expected = sorted(((r.k, r.id) for r in placed), key=lambda r: (-r[0], r[1]))
    assert [(r.k, r.id) for r in sorted(placed, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in placed) == list(range(1, 5001))
    assert positions(rows.drop("position").limit(0), [F.col("id")]).count() == 0


def test_dense_ranks_in_groups(spark):
    pick = random.Random(1)
    data = [(pick.choice(["a", "b", None]), pick.choice([None, 0, 0, 0, *range(50)]), i) for i in range(3000)]
    rows = spark.createDataFrame(data, "g string, v int, i int")
    for by in ([], ["g"]):
        levels = {}
        for g, v, _ in data:
            levels.setdefault(g if by else 0, set()).add(v)
        order = {k: sorted(vs, key=lambda v: (v is None, -(v or 0))) for k, vs in levels.items()}
        found = dense_ranks(rows, "v", by).collect()
        assert len(found) == len(data)
        assert all(r["rank"] == order[r.g if by else 0].index(r.v) + 1 for r in found)


def test_no_window_gathers_all_rows(spark, capsys):
    dense_ranks(spark.range(100), "id").explain()
    assert "Window" not in capsys.readouterr().out
