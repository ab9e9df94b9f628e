"""Learning which breach alerts are real data issues.

Analysts label past alerts (``is_issue``).  A logistic regression over the
alert's dataset, metric and their combination, plus the reviewed group's
amount history around the alert month, scores alerts that still lack a
verdict.  Features never use the verdict, comment, reviewer or label.
Training, scoring and the feature joins all run as Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck.functions.change import exact_percent_change
from driftcheck.functions.periods import is_well_formed, label_of, month_index

CATEGORICAL = ["dataset", "metric", "dataset_metric"]
NUMERIC = ["log_current", "log_previous", "log_pct", "no_current", "no_previous"]


def group_month_totals(facts: DataFrame) -> DataFrame:
    """Amount, units and hours per (dataset, country, site, period)."""
    return (
        facts.where(is_well_formed("period"))
        .groupBy("dataset", "country", "site", "period")
        .agg(F.sum("amount").alias("amount"), F.sum("units").alias("units"), F.sum("hours").alias("hours"))
    )


def alert_features(reviews: DataFrame, facts: DataFrame) -> DataFrame:
    """One feature row per review: categorical keys and the reviewed metric's history."""
    totals = group_month_totals(facts)
    keyed = reviews.select(
        "review_id",
        "is_issue",
        "dataset",
        "country",
        "site",
        "metric",
        "current_period",
        label_of(month_index("current_period") - 1).alias("_previous_period"),
    )

    def side(name: str) -> DataFrame:
        return totals.select(
            F.col("dataset").alias(f"{name}_dataset"),
            F.col("country").alias(f"{name}_country"),
            F.col("site").alias(f"{name}_site"),
            F.col("period").alias(f"{name}_period"),
            F.struct("amount", "units", "hours").alias(name),
        )

    cur, prev = side("cur"), side("prev")
    joined = keyed.join(
        cur,
        (keyed["dataset"] == cur["cur_dataset"])
        & (keyed["country"] == cur["cur_country"])
        & keyed["site"].eqNullSafe(cur["cur_site"])
        & (keyed["current_period"] == cur["cur_period"]),
        "left",
    ).join(
        prev,
        (keyed["dataset"] == prev["prev_dataset"])
        & (keyed["country"] == prev["prev_country"])
        & keyed["site"].eqNullSafe(prev["prev_site"])
        & (keyed["_previous_period"] == prev["prev_period"]),
        "left",
    )
    def metric_value(side_name: str):
        return (
            F.when(F.col("metric") == "amount", F.col(f"{side_name}.amount"))
            .when(F.col("metric") == "units", F.col(f"{side_name}.units"))
            .when(F.col("metric") == "hours", F.col(f"{side_name}.hours"))
        )

    c, p = metric_value("cur"), metric_value("prev")
    pct = exact_percent_change(c, p).cast("double")
    return joined.select(
        "review_id",
        "is_issue",
        "dataset",
        "metric",
        F.concat_ws("|", "dataset", "metric").alias("dataset_metric"),
        F.log1p(F.abs(F.coalesce(c, F.lit(0)).cast("double"))).alias("log_current"),
        F.log1p(F.abs(F.coalesce(p, F.lit(0)).cast("double"))).alias("log_previous"),
        F.log1p(F.abs(F.coalesce(pct, F.lit(0.0)))).alias("log_pct"),
        c.isNull().cast("double").alias("no_current"),
        p.isNull().cast("double").alias("no_previous"),
    )


def triage_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit_triage_model(features: DataFrame) -> PipelineModel:
    """Fit on labelled feature rows (``is_issue`` not NULL)."""
    labelled = features.where(F.col("is_issue").isNotNull()).withColumn("label", F.col("is_issue").cast("double"))
    return triage_pipeline().fit(labelled)


def score_alerts(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``review_id`` and ``issue_probability`` for every feature row."""
    scored = model.transform(features)
    return scored.select("review_id", vector_to_array("probability")[1].alias("issue_probability"))
