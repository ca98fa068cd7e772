"""Model training on Spark ML and scoring with plain Column expressions.

Models are fitted with Spark ML; rows are then scored with the fitted
parameters (scaler means and deviations, logistic coefficients, k-means
centres) written out as Column arithmetic. Scoring then runs inside whole-stage
code generation and does not serialise the fitted model objects into tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.session import ensure_checkpoint_dir


def holdout_flag(id_cols: list[str], seed: int, holdout_share: float) -> Column:
    """True for rows in the evaluation share, decided by a hash of the ids (repeatable)."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c).cast("string") for c in id_cols]), F.lit(1000))
    return h < F.lit(int(holdout_share * 1000))


def _standardised(features: list[str], scaler_model) -> list[Column]:
    means, stds = scaler_model.mean.toArray(), scaler_model.std.toArray()
    return [F.lit(0.0) if std == 0 else (F.col(c).cast("double") - F.lit(float(mean))) / F.lit(float(std))
            for c, mean, std in zip(features, means, stds)]


def fit_and_score(df: DataFrame, features: list[str], label: str, id_cols: list[str],
                  seed: int = 11, holdout_share: float = 0.2) -> tuple[DataFrame, float | None]:
    """Train standardised logistic regression on the training share, score every row.

    Returns the rows with ``score`` (probability of the positive class) and
    ``holdout``, plus the area under the ROC curve on the holdout share (None
    when that share holds a single class).

    Scaling, training, evaluation and the returned rows each read the input,
    so it is computed once and kept in the checkpoint folder.
    """
    ensure_checkpoint_dir(df.sparkSession)
    data = df.withColumn("holdout", holdout_flag(id_cols, seed, holdout_share)).withColumn(
        "_label", F.col(label).cast("double")).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=100, regParam=0.01),
    ])
    model = pipeline.fit(data.where(~F.col("holdout")))
    scaler, lr = model.stages[1], model.stages[2]
    terms = [x * F.lit(float(w)) for x, w in zip(_standardised(features, scaler), lr.coefficients.toArray())]
    margin = reduce(lambda a, b: a + b, terms, F.lit(float(lr.intercept)))
    scored = data.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))
    test = scored.where(F.col("holdout"))
    auc = None
    if test.select("_label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="_label").evaluate(test)
    return scored.drop("_label"), auc


def cluster(df: DataFrame, features: list[str], k: int, seed: int = 5, max_iter: int = 200,
            tol: float = 1e-6) -> DataFrame:
    """K-means on standardised features, iterated until centres move less than ``tol``.

    Adds ``segment``: the index of the nearest centre.
    """
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=max_iter, tol=tol),
    ])
    model = pipeline.fit(df)
    scaler, kmeans = model.stages[1], model.stages[2]
    x = _standardised(features, scaler)
    distances = [reduce(lambda a, b: a + b, [(xi - F.lit(float(ci))) ** 2 for xi, ci in zip(x, centre)])
                 for centre in kmeans.clusterCenters()]
    nearest = F.least(*distances) if len(distances) > 1 else distances[0]
    segment = reduce(lambda acc, i: F.when(distances[i] == nearest, F.lit(i)).otherwise(acc),
                     reversed(range(len(distances))), F.lit(0))
    return df.withColumn("segment", segment)
