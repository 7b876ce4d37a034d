"""Hot keys: one key holding a third of the rows must not change results, and
the per-key reductions must combine on the map side before they shuffle."""

from fleetlens.operators.snapshot import latest_by_key


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _hot_rows(n=3000):
    # Made-up records: key "hot" holds a third of them.
    return [("hot" if i % 3 == 0 else f"k{i % 97}", i, float(i % 11), f"t{i % 5}") for i in range(n)]


def test_latest_by_key_with_a_hot_key(spark):
    df = spark.createDataFrame(_hot_rows(), "key string, id long, x double, tag string").repartition(6)
    got = {r.key: r.id for r in latest_by_key(df, "key", ["x", "id"]).collect()}
    want = {}
    for key, i, x, _ in _hot_rows():
        if key not in want or (x, i) > want[key][0]:
            want[key] = ((x, i), i)
    assert got == {k: v[1] for k, v in want.items()}
    plan = _plan(latest_by_key(df, "key", ["x", "id"]))
    # The plan prints top-down: the partial aggregate sits below (runs before) the exchange on the key.
    assert plan.index("partial_max_by") > plan.index("Exchange hashpartitioning(key")
