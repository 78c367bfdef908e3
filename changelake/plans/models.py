"""Learned jobs: bot-account scoring, hourly volume forecasts and change-rate spikes.

Features and baselines are grouped aggregations over the lake; the
classifier is Spark ML's distributed logistic regression. Nothing is
collected to the driver except single summary numbers (time ranges).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.records import instant_of_epoch
from changelake.functions.text import is_ip_address
from changelake.operators.records import typed_events
from changelake.tables import LAKE_CHANGES, TOPIC_RECORDS, read_table

# Account names that declare a bot: 'bot' in Latin, Cyrillic, Chinese, Japanese and Korean script.
BOT_NAME_PATTERN = r"(?i)(bot|бот|机器人|機器人|ボット|봇)"

FEATURES = [
    "log_changes",
    "wikis",
    "page_ratio",
    "share_edit",
    "share_new",
    "share_log",
    "share_categorize",
    "share_empty_comment",
    "mean_comment_length",
    "share_main_namespace",
    "changes_per_active_hour",
    "name_says_bot",
    "is_ip",
]


def account_features(events: DataFrame) -> DataFrame:
    """Per account: activity, mix of change types, summaries and naming features.

    Distinct counts are HyperLogLog++ estimates: a feature needs no exact
    count, and the estimates aggregate in one pass instead of expanding the
    rows once per distinct column.
    """
    hour = F.floor(F.col("timestamp") / F.lit(3600))
    return (
        events.where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.approx_count_distinct("wiki").alias("wikis"),
            F.approx_count_distinct("title_url").alias("pages"),
            F.avg((F.col("type") == "edit").cast("double")).alias("share_edit"),
            F.avg((F.col("type") == "new").cast("double")).alias("share_new"),
            F.avg((F.col("type") == "log").cast("double")).alias("share_log"),
            F.avg((F.col("type") == "categorize").cast("double")).alias("share_categorize"),
            F.avg((F.coalesce(F.length("comment"), F.lit(0)) == 0).cast("double")).alias("share_empty_comment"),
            F.avg(F.coalesce(F.length("comment"), F.lit(0)).cast("double")).alias("mean_comment_length"),
            F.avg((F.col("namespace") == 0).cast("double")).alias("share_main_namespace"),
            F.approx_count_distinct(hour).alias("active_hours"),
        )
        .select(
            "user",
            F.log1p("changes").alias("log_changes"),
            F.col("wikis").cast("double").alias("wikis"),
            (F.col("pages") / F.col("changes")).alias("page_ratio"),
            *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in
              ("share_edit", "share_new", "share_log", "share_categorize", "share_empty_comment",
               "mean_comment_length", "share_main_namespace")],
            (F.col("changes") / F.greatest(F.col("active_hours"), F.lit(1))).alias("changes_per_active_hour"),
            F.col("user").rlike(BOT_NAME_PATTERN).cast("double").alias("name_says_bot"),
            is_ip_address("user").cast("double").alias("is_ip"),
        )
    )


def train_bot_classifier(lake: DataFrame):
    """Fit a scaled logistic regression on lake accounts labelled by their majority bot flag."""
    labels = (
        lake.where(F.col("user").isNotNull() & F.col("bot").isNotNull())
        .groupBy("user")
        .agg(F.avg(F.col("bot").cast("double")).alias("bot_share"))
        .select("user", (F.col("bot_share") >= 0.5).cast("double").alias("label"))
    )
    training = account_features(lake).join(labels, "user")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    return pipeline.fit(training)


def score_accounts(model, events: DataFrame) -> DataFrame:
    """bot_score (probability of being a bot) and predicted_bot for each account in ``events``."""
    scored = model.transform(account_features(events))
    score = vector_to_array("probability")[1]
    return scored.select("user", score.alias("bot_score"), (score >= 0.5).alias("predicted_bot"))


def run_bot_account_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn bot-like accounts from the lake; score every editor seen on the topic (bot flag unused)."""
    model = train_bot_classifier(read_table(spark, tables_dir, LAKE_CHANGES))
    events = typed_events(read_table(spark, tables_dir, TOPIC_RECORDS)).drop("bot")
    return score_accounts(model, events)


# ---------------------------------------------------------------------------

WEEK_HOURS = 168


def _hour_span(lake: DataFrame) -> tuple[int, int] | None:
    row = lake.where(F.col("timestamp").isNotNull()).agg(
        F.min(F.floor(F.col("timestamp") / 3600)).alias("first"), F.max(F.floor(F.col("timestamp") / 3600)).alias("last")
    ).first()
    if row is None or row["first"] is None:
        return None
    return int(row["first"]), int(row["last"])


def edit_volume_forecast(lake: DataFrame) -> DataFrame:
    """Forecast each site's hourly changes for the week after the lake's last event hour.

    The forecast of an hour is the site's mean hourly rate over the history
    times the share of all sites' changes that fall in that hour of the day
    (times 24). Pooling the daily shape over sites keeps the estimate steady
    for sites with few changes per hour, where a per-site hour-of-week mean
    would mostly repeat noise.
    """
    span = _hour_span(lake)
    if span is None:
        return lake.sparkSession.createDataFrame([], "wiki STRING, hour TIMESTAMP, forecast DOUBLE")
    first, last = span
    hours = float(last - first + 1)
    timed = lake.where(F.col("wiki").isNotNull() & F.col("timestamp").isNotNull()).select(
        "wiki", F.floor(F.col("timestamp") / 3600).alias("h")
    )
    rates = timed.groupBy("wiki").agg((F.count(F.lit(1)) / F.lit(hours)).alias("rate"))
    by_hour = timed.groupBy(F.pmod(F.col("h"), F.lit(24)).alias("hod")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    shape = by_hour.select("hod", (F.col("n") * F.lit(24.0) / total).alias("shape"))
    grid = rates.select("wiki", "rate", F.explode(F.sequence(F.lit(last + 1), F.lit(last + WEEK_HOURS))).alias("h"))
    grid = grid.withColumn("hod", F.pmod(F.col("h"), F.lit(24)))
    return grid.join(shape, on="hod", how="left").select(
        "wiki",
        instant_of_epoch(F.col("h") * 3600).alias("hour"),
        (F.col("rate") * F.coalesce(F.col("shape"), F.lit(0.0))).alias("forecast"),
    )


def run_edit_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edit_volume_forecast(read_table(spark, tables_dir, LAKE_CHANGES))


# ---------------------------------------------------------------------------

SPIKE_Z = 4.0
SPIKE_MIN_CHANGES = 3


def minute_baseline(lake: DataFrame) -> DataFrame:
    """Per (wiki, hour of day): mean and variance of changes per minute over the lake's days."""
    row = lake.where(F.col("timestamp").isNotNull()).agg(
        F.min(F.floor(F.col("timestamp") / 86400)).alias("d0"), F.max(F.floor(F.col("timestamp") / 86400)).alias("d1")
    ).first()
    days = 1 if row is None or row["d0"] is None else int(row["d1"]) - int(row["d0"]) + 1
    minutes = float(days * 60)
    per_minute = (
        lake.where(F.col("wiki").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("wiki", F.floor(F.col("timestamp") / 60).alias("m"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return (
        per_minute.groupBy("wiki", F.pmod(F.floor(F.col("m") / 60), F.lit(24)).alias("hod"))
        .agg(F.sum("c").alias("s"), F.sum(F.col("c") * F.col("c")).alias("s2"))
        .select(
            "wiki",
            "hod",
            (F.col("s") / minutes).alias("mean"),
            (F.col("s2") / minutes - (F.col("s") / minutes) ** 2).alias("var"),
        )
    )


def activity_spikes(lake: DataFrame, events: DataFrame, z: float = SPIKE_Z,
                    min_changes: int = SPIKE_MIN_CHANGES) -> DataFrame:
    """Every active (wiki, minute) on the topic with its expected rate, z-score and spike flag.

    A minute is flagged when its change count departs sharply from the
    site's learned per-minute pattern for that hour of day: at least ``z``
    deviations above it and at least ``min_changes`` changes.
    """
    baseline = minute_baseline(lake)
    current = (
        events.where(F.col("wiki").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("wiki", F.floor(F.col("timestamp") / 60).alias("m"))
        .agg(F.count(F.lit(1)).alias("changes"), F.count_if(F.col("bot")).alias("bot_changes"))
        .withColumn("hod", F.pmod(F.floor(F.col("m") / 60), F.lit(24)))
    )
    joined = current.join(baseline, ["wiki", "hod"], "left")
    mean = F.coalesce(F.col("mean"), F.lit(0.0))
    spread = F.sqrt(F.coalesce(F.col("var"), F.lit(0.0)) + mean + F.lit(1.0))
    score = (F.col("changes") - mean) / spread
    return joined.select(
        "wiki",
        instant_of_epoch(F.col("m") * 60).alias("minute"),
        "changes",
        "bot_changes",
        mean.alias("expected"),
        score.alias("z_score"),
        ((score >= F.lit(z)) & (F.col("changes") >= F.lit(min_changes))).alias("spike"),
    )


def run_activity_spike_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic minutes per site with their expected rate from the lake, z-score and spike flag."""
    return activity_spikes(
        read_table(spark, tables_dir, LAKE_CHANGES), typed_events(read_table(spark, tables_dir, TOPIC_RECORDS))
    )
