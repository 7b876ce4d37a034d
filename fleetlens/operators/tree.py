"""Decision trees with the feature encoding the reports use.

Numeric features enter as finite numbers with null, NaN and infinities as 0;
each categorical column becomes one indicator per stored value, with null as
a value of its own.  Training and scoring run on the executors; only the
fitted tree (at most 63 nodes at depth 5) lives on the driver.

The probability tree counts rows per value instead of giving every row one
number per indicator, so a row costs the same however many values a column has.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import Bucketizer, IndexToString, OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import numeric_or_zero
from fleetlens.session import materialize

NULL_TOKEN = "<null>"


class FeatureEncoder:
    """Fitted encoding of numeric and categorical columns into one vector."""

    def __init__(self, numeric: Sequence[str], categorical: Sequence[str], out: str = "features"):
        self.numeric, self.categorical, self.out = list(numeric), list(categorical), out
        self.model = None

    def _prepare(self, df: DataFrame) -> DataFrame:
        num = {f"_num_{c}": numeric_or_zero(c) for c in self.numeric}
        cat = {f"_cat_{c}": F.coalesce(F.col(c), F.lit(NULL_TOKEN)) for c in self.categorical}
        return df.withColumns({**num, **cat})

    def fit(self, df: DataFrame) -> "FeatureEncoder":
        stages = []
        inputs = [f"_num_{c}" for c in self.numeric]
        if self.categorical:
            cat = [f"_cat_{c}" for c in self.categorical]
            idx = [f"_idx_{c}" for c in self.categorical]
            vec = [f"_ohe_{c}" for c in self.categorical]
            stages += [
                StringIndexer(inputCols=cat, outputCols=idx, handleInvalid="keep", stringOrderType="alphabetAsc"),
                OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=False, handleInvalid="keep"),
            ]
            inputs += vec
        stages.append(VectorAssembler(inputCols=inputs, outputCol=self.out))
        self.model = Pipeline(stages=stages).fit(self._prepare(df))
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        drop = [f"_num_{c}" for c in self.numeric]
        for c in self.categorical:
            drop += [f"_cat_{c}", f"_idx_{c}", f"_ohe_{c}"]
        return self.model.transform(self._prepare(df)).drop(*drop)


def number_sql(column: str) -> str:
    """``column`` as a finite number, with null, NaN and infinities as 0."""
    return f"IF(ABS(CAST(`{column}` AS DOUBLE)) < DOUBLE('Infinity'), CAST(`{column}` AS DOUBLE), 0D)"


def text_sql(column: str) -> str:
    return f"COALESCE(`{column}`, '{NULL_TOKEN}')"


def thresholds(values: list[float], most: int) -> list[float]:
    """At most ``most`` cuts, halfway between neighbouring values, that leave about equally many values between them."""
    counts = sorted(Counter(values).items())
    middles = [(a + b) / 2 for (a, _), (b, _) in zip(counts, counts[1:])]
    if len(middles) <= most:
        return middles
    stride = target = len(values) / (most + 1)
    cuts, seen = [], 0
    for (_, n), (_, following), middle in zip(counts, counts[1:], middles):
        seen += n
        if abs(seen - target) < abs(seen + following - target):
            cuts.append(middle)
            target += stride
    return cuts


def best_splits(counts: DataFrame, numbers: int, min_leaf: int) -> DataFrame:
    """The split of each ``node`` that lowers the variance of the label most, where one does.

    ``counts`` has the rows ``n`` and positive ones ``hits`` per node, ``feature`` and ``code``.  The first ``numbers``
    features are numbers, of which rows up to a code go left; of the others, rows with a code go right.
    """
    def variance(side: str) -> str:
        return f"({side}_hits - {side}_hits * {side}_hits / {side}_n) / {side}_n"

    feature = "PARTITION BY node, feature"
    sums = [f"SUM({c}) OVER ({feature}) AS all_{c}" for c in ("n", "hits")]
    sums += [f"SUM({c}) OVER ({feature} ORDER BY code ROWS UNBOUNDED PRECEDING) AS to_{c}" for c in ("n", "hits")]
    return (
        counts.selectExpr("*", *sums)
        .selectExpr("*", *(f"IF(feature < {numbers}, to_{c}, all_{c} - {c}) AS left_{c}" for c in ("n", "hits")))
        .selectExpr("*", *(f"all_{c} - left_{c} AS right_{c}" for c in ("n", "hits")))
        .where(f"left_n >= {min_leaf} AND right_n >= {min_leaf}")
        .selectExpr("*", f"{variance('all')} - left_n / all_n * {variance('left')} - right_n / all_n * {variance('right')} AS gain")
        .where("gain > 0").groupBy("node").agg(F.expr(
            "MIN_BY(STRUCT(feature, code, left_n, left_hits, right_n, right_hits), STRUCT(-gain, feature, code))"
        ).alias("split")).select("node", "split.*")
    )


def fit_probability_tree(
    train: DataFrame, label: str, numeric: Sequence[str], categorical: Sequence[str], max_depth: int = 5,
    min_leaf: int = 30, max_bins: int = 128, seed: int = 42,
) -> str:
    """Tree whose leaf value is the share of positive training rows in the leaf, as an SQL expression of the columns.

    Each level counts the rows per node and value once and takes the best split of every node.  Numbers are cut at
    quantiles, which come from a sample of ``max_bins`` squared rows where there are more; everything else uses all rows.
    """
    points = train.select(
        F.col(label).cast("double").alias("_hit"), *(F.expr(number_sql(c)).alias(c) for c in numeric),
        *(F.expr(text_sql(c)).alias(c) for c in categorical),
    )
    total, hits, *found = points.agg(F.count("*"), F.sum("_hit"), *(F.array_sort(F.collect_set(c)) for c in categorical)).first()
    if not total:
        raise ValueError("the tree has no rows to learn from")
    few = max(max_bins**2, 10_000)
    sample = (points if total <= few else points.sample(few / total, seed)).select(*numeric).toPandas()
    cuts = {c: thresholds(sample[c].tolist(), min(max_bins, total) - 1) for c in numeric}
    cuts = {c: t for c, t in cuts.items() if t}
    features = [*cuts, *categorical]
    texts = dict(zip(categorical, found))
    indexer = StringIndexerModel.from_arrays_of_labels(found, list(categorical), [f"_code_{c}" for c in categorical])
    coded = indexer.transform(points)
    if cuts:
        # A bucket begins at its lower edge, while a row equal to a threshold belongs below it.
        edges = [[-math.inf, *(math.nextafter(t, math.inf) for t in ts), math.inf] for ts in cuts.values()]
        coded = Bucketizer(splitsArray=edges, inputCols=list(cuts), outputCols=[f"_code_{c}" for c in cuts]).transform(coded)
    coded = materialize(coded.select("_hit", F.array(*(F.col(f"_code_{c}").cast("int") for c in features)).alias("codes")))

    splits: dict[int, tuple[int, int]] = {}  # feature and code that send a row to node 2 * n or 2 * n + 1
    share = {1: hits / total}

    def by_code(feature: int, code: int) -> str:
        return f"codes[{feature}] {'<=' if feature < len(cuts) else '<>'} {code}"

    def by_column(feature: int, code: int) -> str:
        column = features[feature]
        if column in cuts:
            return f"{number_sql(column)} <= {cuts[column][code]!r}D"
        return f"{text_sql(column)} <> CAST(X'{texts[column][code].encode().hex()}' AS STRING)"

    def tree_sql(test, leaf, node: int = 1) -> str:
        if node not in splits:
            return leaf(node)
        return f"IF({test(*splits[node])}, {tree_sql(test, leaf, 2 * node)}, {tree_sql(test, leaf, 2 * node + 1)})"

    level = [1]
    for _ in range(max_depth):
        placed = coded.select("_hit", "codes", F.expr(tree_sql(by_code, str)).alias("node")).where(F.col("node").isin(level))
        counts = placed.select("node", "_hit", F.posexplode("codes").alias("feature", "code")).groupBy("node", "feature", "code").agg(
            F.count("*").cast("double").alias("n"), F.sum("_hit").alias("hits")
        )
        level = []
        for r in best_splits(counts, len(cuts), min_leaf).collect():  # a row per node
            splits[r.node] = r.feature, r.code
            share[2 * r.node], share[2 * r.node + 1] = r.left_hits / r.left_n, r.right_hits / r.right_n
            level += [2 * r.node, 2 * r.node + 1]
        if not level:
            break
    return tree_sql(by_column, lambda node: f"{share[node]!r}D")


def fit_label_tree(
    train: DataFrame, label: str, features: str = "features", max_depth: int = 5,
    min_leaf: int = 30, max_bins: int = 128, seed: int = 42,
):
    """Multi-class tree on string labels; returns (indexer, tree, label list)."""
    indexer = StringIndexer(inputCol=label, outputCol="_label_idx", stringOrderType="alphabetAsc").fit(train)
    clf = DecisionTreeClassifier(
        featuresCol=features, labelCol="_label_idx", predictionCol="_pred_idx", maxDepth=max_depth,
        minInstancesPerNode=min_leaf, maxBins=max_bins, seed=seed,
    )
    tree = clf.fit(indexer.transform(train))
    return tree, indexer.labels


def predict_labels(tree, labels: list[str], df: DataFrame, out: str) -> DataFrame:
    scored = tree.transform(df)
    back = IndexToString(inputCol="_pred_idx", outputCol=out, labels=labels)
    return back.transform(scored).drop("_pred_idx", "rawPrediction", "probability")
