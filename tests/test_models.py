import math

from pyspark.sql import functions as F
from fleetlens.operators.ranking import global_row_number
from fleetlens.sources.tables import load_table


def test_global_row_number_matches_sorted_positions(spark):
    df = spark.createDataFrame([(i % 37, i) for i in range(500)], "k long, v long").repartition(5)
    got = global_row_number(df, [F.col("k")], partitions=4).collect()
    assert sorted(r.row_number for r in got) == list(range(1, 501))
    for r in got:
        assert sum(1 for i in range(500) if i % 37 < r.k) < r.row_number <= sum(1 for i in range(500) if i % 37 <= r.k)
