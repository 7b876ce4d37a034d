"""Items that occur together, and what the presence of some says about another."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import materialize


def association_rules(baskets: DataFrame, items: str, one_in: int) -> DataFrame:
    """One row for each item of each set of two or more items that at least one basket in ``one_in`` includes.

    ``antecedent`` has the set's other items in ascending order.  Sets of any size are found; how many there are is
    bounded by how often they must occur, not by the number of baskets.  ``items`` is an array of distinct values.
    """
    baskets = materialize(baskets.select(items))
    n = baskets.count()
    columns = ["antecedent", "consequent", "basket_count", "support", "confidence", "lift"]
    # Support is a fraction there, which rounding could lift above a count that just suffices; the exact test follows.
    model = FPGrowth(itemsCol=items, minSupport=min(1 / one_in, 1.0) * (1 - 1e-9)).fit(baskets)
    frequent = materialize(
        model.freqItemsets.filter(F.col("freq") * one_in >= n).select(F.array_sort("items").alias("set"), F.col("freq").alias("basket_count"))
    )
    count_of = lambda name: frequent.select(F.col("set").alias(name), F.col("basket_count").alias(f"_{name}_count"))
    consequent = count_of("consequent").filter(F.size("consequent") == 1).withColumn("consequent", F.col("consequent")[0])
    return (
        frequent.filter(F.size("set") > 1)
        .withColumn("consequent", F.explode("set"))
        .withColumn("antecedent", F.array_remove("set", F.col("consequent")))
        .join(count_of("antecedent"), "antecedent").join(consequent, "consequent")
        .withColumn("support", F.col("basket_count") / n)
        .withColumn("confidence", F.col("basket_count") / F.col("_antecedent_count"))
        .withColumn("lift", F.col("confidence") / (F.col("_consequent_count") / n))
        .select(*columns)
    )
