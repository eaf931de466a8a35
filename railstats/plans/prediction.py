"""Delay prediction and on-time classification with Spark ML.

Features hold only what was known before the event: the earliest estimate
published before the advertised time, the state as of the last poll some
hours ahead, the delay at the previous stop if it was made by then, station,
local hour, weekday, operator, and how the train, the station and its hour
did on earlier operating days. The label comes from actual times alone.
Models are fitted on earlier operating days and evaluated on the later,
held-out days; the result is one row of metrics per split, next to a naive
baseline, so accuracy can be tracked run to run.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railstats.config import DEFAULT, RailConfig
from railstats.functions.timefn import local_wall_clock, minutes_between
from railstats.operators.joins import broadcast_checked
from railstats.plans.history import KEY
from railstats.plans.raw import keyed_rows
from railstats.plans.runs import run_window
from railstats.session import cut_lineage

CATEGORICAL = ("station", "operator", "hour", "weekday")
# Past results are taken by these keys, each over all earlier operating days.
PAST_KEYS = {"train": ["train_ident"], "station": ["station"], "station_hour": ["station", "hour"]}
PAST_FEATURES = [f"{name}_{what}" for name in PAST_KEYS for what in ("on_time", "delay")]


def _encoders() -> list:
    stages = []
    for c in CATEGORICAL:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
    return stages


def with_past_results(df: DataFrame, threshold: int = DEFAULT.on_time_threshold) -> DataFrame:
    """Add the on-time share and mean delay of earlier operating days, by each of ``PAST_KEYS``.

    Five imagined passages, four of them on time and none with a delay, stand in for missing history.
    """
    for name, key in PAST_KEYS.items():
        daily = df.groupBy(*key, "operating_day").agg(
            F.count("delay").alias("n"), F.count_if(F.col("delay") <= threshold).alias("on_time"), F.sum("delay").alias("delay")
        )
        earlier = Window.partitionBy(*key).orderBy("operating_day").rowsBetween(Window.unboundedPreceding, -1)

        def total(c: str):
            return F.coalesce(F.sum(c).over(earlier), F.lit(0))

        past = daily.select(
            *key,
            "operating_day",
            ((total("on_time") + 4) / (total("n") + 5)).alias(f"{name}_on_time"),
            (total("delay") / (total("n") + 5)).alias(f"{name}_delay"),
        )
        df = df.join(past, [*key, "operating_day"])
    return df


def passage_features(landed: DataFrame, passages: DataFrame, poll_log: DataFrame, hours_ahead: int = 2, cfg: RailConfig = DEFAULT) -> DataFrame:
    """One row per passage: its actual delay (NULL without an actual time) and what was known before."""
    polls = broadcast_checked(poll_log.select("poll_id", "requested_at"))
    advertised = F.col("advertised_time_at_location")
    known = keyed_rows(landed, cfg).join(polls, "poll_id").where(F.col("requested_at") <= advertised)
    order = F.struct("poll_id", "element_no")
    estimate = F.col("estimated_time_at_location")
    ahead = F.col("requested_at") <= advertised - F.expr(f"INTERVAL {hours_ahead} HOURS")
    early = known.groupBy(*KEY).agg(
        F.min_by(estimate, F.when(estimate.isNotNull(), order)).alias("first_estimate"),
        F.max_by(estimate, F.when(ahead, order)).alias("estimate_ahead"),
        F.max_by("canceled", F.when(ahead, order)).alias("canceled_ahead"),
    ).withColumnsRenamed({"advertised_train_ident": "train_ident", "advertised_time_at_location": "advertised_time"})

    due = F.col("advertised_time")
    w = run_window()
    before = F.when(F.lag("actual_time").over(w) <= due, F.lag(minutes_between(due, F.col("actual_time"))).over(w))
    events = passages.select(
        "train_ident", "location_signature", "activity_type", "advertised_time", "operating_day", "operator",
        minutes_between(due, F.col("actual_time")).alias("delay"),
        before.alias("previous"),
    )
    local = local_wall_clock(due, cfg.tz)

    def minutes(c: str, name: str) -> list:
        """A delay in minutes, 0 if unknown, and whether it is known."""
        return [F.coalesce(F.col(c), F.lit(0)).cast("double").alias(name), F.col(c).isNotNull().cast("double").alias(f"has_{name}")]

    rows = (
        events.join(early, ["train_ident", "location_signature", "activity_type", "advertised_time"], "left")
        .withColumn("early", minutes_between(due, F.col("first_estimate")))
        .withColumn("ahead", minutes_between(due, F.col("estimate_ahead")))
        .select(
            "train_ident", "operating_day", "activity_type", "delay",
            F.col("location_signature").alias("station"),
            F.coalesce("operator", F.lit("unknown")).alias("operator"),
            F.hour(local).cast("string").alias("hour"),
            F.weekday(local).cast("string").alias("weekday"),
            *minutes("early", "early_estimate"),
            *minutes("ahead", "ahead_estimate"),
            *minutes("previous", "previous_delay"),
            F.coalesce(F.col("canceled_ahead").cast("double"), F.lit(0.0)).alias("canceled_ahead"),
        )
    )
    # The models read the features many times; compute them once.
    return cut_lineage(with_past_results(cut_lineage(rows), cfg.on_time_threshold))


def split_day(features: DataFrame, train_share: float = 0.7) -> date:
    """The first held-out operating day: days are split by time, earliest ``train_share`` for fitting."""
    days = features.select("operating_day").distinct()
    w = Window.orderBy("operating_day")
    ranked = days.select("operating_day", F.percent_rank().over(w).alias("p"))
    return ranked.where(F.col("p") >= train_share).agg(F.min("operating_day")).first()[0]


def delay_prediction_model(features: DataFrame, train_share: float = 0.7) -> DataFrame:
    """Linear regression of final delay; metrics (rmse, mae) per split next to the early-estimate baseline."""
    data = features.where(F.col("delay").isNotNull()).withColumn("label", F.col("delay").cast("double"))
    cut = split_day(data, train_share)
    train, test = data.where(F.col("operating_day") < cut), data.where(F.col("operating_day") >= cut)
    numeric = ["early_estimate", "has_early_estimate", "previous_delay", "has_previous_delay", *PAST_FEATURES]
    pipe = Pipeline(
        stages=_encoders()
        + [
            VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in CATEGORICAL], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.1),
        ]
    )
    model = pipe.fit(train)

    def metrics(df: DataFrame, split: str) -> DataFrame:
        pred = model.transform(df)
        err = F.col("prediction") - F.col("label")
        base = F.col("early_estimate") - F.col("label")
        return pred.agg(
            F.lit(split).alias("split"),
            F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
            F.avg(F.abs(err)).alias("mae"),
            F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
            F.avg(F.abs(base)).alias("baseline_mae"),
        )

    return metrics(train, "train").unionByName(metrics(test, "test")).withColumn("first_test_day", F.lit(cut))


def on_time_classifier(features: DataFrame, threshold: int = DEFAULT.on_time_threshold, train_share: float = 0.7) -> DataFrame:
    """Logistic regression of on-time departure from what was known hours ahead; accuracy and AUC per split."""
    data = features.where((F.col("activity_type") == "Avgang") & F.col("delay").isNotNull()).withColumn(
        "label", (F.col("delay") <= threshold).cast("double")
    )
    cut = split_day(data, train_share)
    train, test = data.where(F.col("operating_day") < cut), data.where(F.col("operating_day") >= cut)
    numeric = ["ahead_estimate", "has_ahead_estimate", "canceled_ahead", *PAST_FEATURES]
    pipe = Pipeline(
        stages=_encoders()
        + [
            VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in CATEGORICAL], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    )
    model = pipe.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")

    def metrics(df: DataFrame, split: str) -> DataFrame:
        pred = model.transform(df)
        area = auc.evaluate(pred)
        return pred.agg(
            F.lit(split).alias("split"),
            F.count(F.lit(1)).alias("n"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg("label").alias("on_time_rate"),
            F.lit(area).alias("auc"),
        )

    return metrics(train, "train").unionByName(metrics(test, "test")).withColumn("first_test_day", F.lit(cut))
