"""Scrap-rate prediction from the flat production feature table.

A regularised (elastic-net) linear regression, trained on the cluster with
Spark ML, predicts each work order's scrap rate in percent from its OEE
figures, quantities, duration, stoppage and declared-scrap totals, machine
and workshop.  The order's own recorded scrap quantity is not a feature,
since the rate is computed from it.

Orders are split for evaluation by a hash of their code, so the split is
stable across runs and task retries; about one order in five is held out.
The model is fitted on the others and applied to every order with a known
or unknown rate, so the output covers the whole feature table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.config import RunConfig
from plantline.plans.gold_jobs import models
from plantline.sinks.store import Store
from plantline.sinks.workspace import new_workspace

NUMERIC_FEATURES = [
    "qte_prevue",
    "qte_produite",
    "trs_pct",
    "disponibilite_pct",
    "performance_pct",
    "qualite_pct",
    "duree_of_min",
    "nb_arrets",
    "duree_arrets_totale_min",
    "nb_arrets_longs",
    "nb_lignes_rebut",
    "qte_rebut_declaree",
]
CATEGORICAL_FEATURES = ["machine", "atelier"]
LABEL = "taux_rebut_pct"
# One order in HOLDOUT_BUCKETS is held out for evaluation.
HOLDOUT_BUCKETS = 5


@dataclass
class ScrapModel:
    model: PipelineModel
    rmse: float | None
    mae: float | None


# Missing figures (no OEE reading, open order) are 0 with an indicator column.
MISSING_FLAGS = {"has_reading": "trs_pct", "has_end": "duree_of_min"}


def feature_frame(features: DataFrame) -> DataFrame:
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES]
    cols += [F.col(src).isNotNull().cast("double").alias(flag) for flag, src in MISSING_FLAGS.items()]
    cats = [F.coalesce(F.col(c), F.lit("NONE")).alias(c) for c in CATEGORICAL_FEATURES]
    held_out = F.pmod(F.xxhash64("code_of"), F.lit(HOLDOUT_BUCKETS)) == 0
    return features.select(
        "production_key",
        "code_of",
        *cols,
        *cats,
        F.col(LABEL).cast("double").alias("label"),
        F.when(held_out, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=NUMERIC_FEATURES + list(MISSING_FLAGS) + [f"{c}_vec" for c in CATEGORICAL_FEATURES],
        outputCol="features",
    )
    # Tree ensembles overfit the weak signal of these features on held-out
    # orders; the penalised linear fit stays at least as good as the mean.
    regression = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.5)
    return Pipeline(stages=[*indexers, encoder, assembler, regression])


def fit(frame: DataFrame) -> ScrapModel:
    train = frame.where((F.col("split") == "train") & F.col("label").isNotNull())
    test = frame.where((F.col("split") == "test") & F.col("label").isNotNull())
    model = pipeline().fit(train)
    scored = model.transform(test)
    rmse = mae = None
    if test.limit(1).count():
        rmse = RegressionEvaluator(metricName="rmse").evaluate(scored)
        mae = RegressionEvaluator(metricName="mae").evaluate(scored)
    return ScrapModel(model=model, rmse=rmse, mae=mae)


def scrap_rate_model(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Predicted scrap rate of every work order of the feature table.

    Columns: production_key, code_of, taux_rebut_pct (recorded, may be
    NULL), predicted_taux_rebut_pct and split (train or test).
    """
    store = Store(spark, new_workspace(spark, "scrap_rate_model"))
    # Stored once: training iterates over it, and the stored copy cuts the lineage back to bronze.
    frame = store.publish("_work/scrap_features", feature_frame(models(spark, root, cfg).production_features))
    fitted = fit(frame)
    scored = fitted.model.transform(frame)
    return scored.select(
        "production_key",
        "code_of",
        F.col("label").alias("taux_rebut_pct"),
        F.col("prediction").alias("predicted_taux_rebut_pct"),
        "split",
    )
