"""A per-minute incident model: features from request metrics, labels from the register.

Features of a (service, minute) use only that service's request events up to
the end of the minute: the minute's own counts and mean response time, the
same over the trailing 5, 15 and 60 minutes, and their departure from the
service's trailing day. All are range-frame windows over per-minute
aggregates, so a hot service contributes minutes, not events, to any window.
A logistic regression (Spark ML) is trained on minutes before a cut-off,
with classes weighted to balance the rare incident minutes, and scores every
minute.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.joins import interval_join
from logweave.session import materialize

MINUTE_US = 60_000_000
TRAILING = (5, 15, 60)
BASELINE_MINUTES = 1440


def minute_features(events: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per service and minute with events, and the names of its feature columns."""
    timed = events.where(F.col("event_time").isNotNull() & F.col("service").isNotNull())
    per_minute = timed.groupBy(
        "service", F.floor(F.unix_micros("event_time") / F.lit(MINUTE_US)).alias("minute")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.coalesce(F.col("category") == "CRITICAL", F.lit(False))).alias("criticals"),
        F.count_if(F.coalesce(F.col("category") == "ERROR", F.lit(False))).alias("errors"),
        F.sum("response_time").alias("rt_sum"),
        F.count("response_time").alias("rt_n"),
    )
    by_service = Window.partitionBy("service").orderBy("minute")
    cols = [F.col("service"), F.col("minute")]
    features = []

    def ratio(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    for span in (1,) + TRAILING:
        frame = by_service.rangeBetween(-(span - 1), 0)
        req = F.sum("requests").over(frame)
        crit = F.sum("criticals").over(frame)
        err = F.sum("errors").over(frame)
        # log scale keeps a few huge response times from dominating the model
        rt = F.log1p(F.greatest(ratio(F.sum("rt_sum").over(frame), F.sum("rt_n").over(frame)), F.lit(0.0)))
        names = [f"req_{span}", f"crit_{span}", f"crit_ratio_{span}", f"err_ratio_{span}", f"rt_{span}"]
        cols += [
            req.cast("double").alias(names[0]),
            crit.cast("double").alias(names[1]),
            ratio(crit, req).alias(names[2]),
            ratio(err, req).alias(names[3]),
            rt.alias(names[4]),
        ]
        features += names
    day = by_service.rangeBetween(-BASELINE_MINUTES, -61)
    cols += [
        ratio(F.sum("criticals").over(day), F.sum("requests").over(day)).alias("base_crit_ratio"),
        F.log1p(F.greatest(ratio(F.sum("rt_sum").over(day), F.sum("rt_n").over(day)), F.lit(0.0)))
        .alias("base_rt"),
        (
            F.coalesce(F.sum("requests").over(day), F.lit(0)).cast("double")
            / F.lit(float(BASELINE_MINUTES - 60))
        ).alias("base_rate"),
    ]
    out = per_minute.select(*cols)
    for span in TRAILING:
        out = out.withColumn(f"crit_lift_{span}", F.col(f"crit_ratio_{span}") - F.col("base_crit_ratio"))
        out = out.withColumn(f"rt_lift_{span}", F.col(f"rt_{span}") - F.col("base_rt"))
        out = out.withColumn(
            f"rate_lift_{span}",
            F.when(F.col("base_rate") > 0, F.col(f"req_{span}") / F.lit(float(span)) / F.col("base_rate"))
            .otherwise(1.0),
        )
        features += [f"crit_lift_{span}", f"rt_lift_{span}", f"rate_lift_{span}"]
    features += ["base_crit_ratio", "base_rate"]
    return out.withColumn("window_start", F.timestamp_micros(F.col("minute") * MINUTE_US)), features


def incident_labels(minutes: DataFrame, incidents: DataFrame) -> DataFrame:
    """Adds ``label``: 1 when the minute starts inside an incident of its service."""
    attributed = incidents.where(F.col("service").isNotNull())
    spans = attributed.select("service", "opened_at", F.col("resolved_at").alias("_end"))
    inside = (
        interval_join(minutes.select("service", "minute", "window_start"), spans, "service",
                      "window_start", "opened_at", "_end")
        .select("service", "minute")
        .distinct()
        .withColumn("label", F.lit(1))
    )
    return minutes.join(inside, ["service", "minute"], "left").withColumn(
        "label", F.coalesce("label", F.lit(0)).cast("int")
    )


def train_and_score(labelled: DataFrame, features: list[str], train_before: str) -> DataFrame:
    """Fits on minutes before ``train_before`` (UTC text) and scores every minute in [0, 1]."""
    # Training and scoring read the features several times: materialise them once
    # in the session's checkpoint folder (they are per minute, far fewer than events).
    labelled = materialize(labelled.fillna(0.0, subset=features), "incident-features")
    train = labelled.where(F.col("window_start") < F.to_timestamp(F.lit(train_before)))
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if counts.get(1, 0) == 0 or counts.get(0, 0) == 0:
        # Without both classes there is nothing to learn: rank by CRITICAL lift.
        score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("crit_lift_15")))
        return labelled.withColumn("score", score.cast("double"))
    total = counts[0] + counts[1]
    weight = F.when(F.col("label") == 1, F.lit(total / (2.0 * counts[1]))).otherwise(
        F.lit(total / (2.0 * counts[0]))
    )
    assembler = VectorAssembler(inputCols=features, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="w", regParam=0.01, maxIter=50
    )
    fitted = Pipeline(stages=[assembler, scaler, model]).fit(train.withColumn("w", weight))
    scored = fitted.transform(labelled)
    return scored.withColumn("score", vector_to_array("probability")[1]).drop(
        "raw", "features", "rawPrediction", "probability", "prediction"
    )


def predict_incidents(events: DataFrame, incidents: DataFrame, train_before: str) -> DataFrame:
    """Every (window_start, service) minute with its incident label and model score."""
    minutes, features = minute_features(events)
    labelled = incident_labels(minutes, incidents)
    return train_and_score(labelled, features, train_before).select(
        "window_start", "service", "label", "score"
    )
