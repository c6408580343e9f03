import random

from pyspark.sql import functions as F

from procurelens.functions.ordering import with_global_order


def test_positions_and_running_sums_match_a_sequential_pass(spark):
    rng = random.Random(5)
    rows = [(f"S{i:05d}", float(rng.choice([0, 0, 0, rng.randint(1, 50)]))) for i in range(3000)]
    df = spark.createDataFrame(rows, "supplier_id string, v double").repartition(13)
    got = with_global_order(df, [F.desc("v"), F.asc("supplier_id")], "pos", running_of="v").collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    by_id = {r["supplier_id"]: r for r in got}
    running = 0.0
    for position, (sid, v) in enumerate(expected, start=1):
        running += v
        row = by_id[sid]
        assert row["pos"] == position
        assert abs(row["running_v"] - running) < 1e-6
        assert row["total_v"] == sum(r[1] for r in rows)
