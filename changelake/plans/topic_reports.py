"""Reports over the topic's records: completeness, skew, copies, payload quality and timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.jsontext import top_level_names, with_schema_problem
from changelake.functions.records import bytes_as_text, epoch_seconds_of, parse_event, utc_date_of_epoch
from changelake.operators.ordered import with_previous
from changelake.schema import EVENT_FIELD_NAMES
from changelake.tables import LAKE_CHANGES, TOPIC_RECORDS, read_table

OFFSET_BLOCK = 1 << 20


def offset_gap_report(records: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range, records, missing offsets, largest gap, time range.

    The largest gap compares each record with the one before it in offset
    order, computed in blocks of offsets so a huge partition is spread over
    many tasks.
    """
    with_prev = with_previous(
        records.select("topic", "partition", "offset"),
        keys=["topic", "partition"],
        order=["offset"],
        bucket=F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)),
    )
    gaps = with_prev.groupBy("topic", "partition").agg(
        F.max(F.col("offset") - F.col("prev.offset") - 1).alias("max_gap")
    )
    summary = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return summary.join(gaps, ["topic", "partition"]).select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        F.coalesce(F.col("max_gap"), F.lit(0)).cast("bigint").alias("max_gap"),
        "first_time",
        "last_time",
    )


OFFSET_GAP_REPORT_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       coalesce(max("offset" - prev - 1), 0) AS max_gap,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM topic_records)
GROUP BY topic, "partition"
"""


def run_offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offset_gap_report(read_table(spark, tables_dir, TOPIC_RECORDS))


# ---------------------------------------------------------------------------


def key_skew_report(records: DataFrame, k: int = 5) -> DataFrame:
    """Per partition, the k keys with the most records and their share of the partition.

    Keys are counted with a partial aggregation, ranked with a group limit
    applied before the shuffle, and joined with per-partition totals (one row
    per partition), so no task sees all keys of a partition.
    """
    per_key = records.groupBy("partition", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = records.groupBy("partition").agg(F.count(F.lit(1)).alias("partition_records"))
    ranked = Window.partitionBy("partition").orderBy(F.col("records").desc(), F.col("key").asc_nulls_last())
    top = per_key.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return (
        top.join(totals, on="partition", how="inner")
        .select(
            "partition",
            "rank",
            bytes_as_text("key").alias("key"),
            "records",
            "partition_records",
            (F.col("records") / F.col("partition_records")).alias("share"),
        )
    )


KEY_SKEW_REPORT_SQL = """
SELECT "partition", rank, decode(key) AS key, records, partition_records,
       records / partition_records AS share
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY "partition" ORDER BY records DESC, key ASC NULLS LAST) AS INTEGER) AS rank,
             sum(records) OVER (PARTITION BY "partition") AS partition_records
      FROM (SELECT "partition", key, count(*) AS records FROM topic_records GROUP BY 1, 2))
WHERE rank <= 5
"""


def run_key_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_skew_report(read_table(spark, tables_dir, TOPIC_RECORDS))


# ---------------------------------------------------------------------------


def redelivered_records(records: DataFrame) -> DataFrame:
    """Groups of two or more records with equal key and value bytes: re-sent copies."""
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (
        records.groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            first.alias("first"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .where(F.col("copies") >= 2)
        .select(
            bytes_as_text("key").alias("key"),
            bytes_as_text("value").alias("value"),
            "copies",
            F.col("first.partition").alias("first_partition"),
            F.col("first.offset").alias("first_offset"),
            "first_time",
            "last_time",
        )
    )


REDELIVERED_RECORDS_SQL = """
SELECT decode(key) AS key, decode(value) AS value, count(*) AS copies,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM topic_records GROUP BY key, value HAVING count(*) >= 2
"""


def run_redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivered_records(read_table(spark, tables_dir, TOPIC_RECORDS))


# ---------------------------------------------------------------------------


def payload_error_breakdown(records: DataFrame) -> DataFrame:
    """Records and distinct keys per first schema problem of the value ('ok' when none)."""
    texts = records.select("key", bytes_as_text("value").alias("text"))
    return (
        with_schema_problem(texts, "text", "reason")
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("key").alias("distinct_keys"))
    )


def run_payload_error_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_error_breakdown(read_table(spark, tables_dir, TOPIC_RECORDS))


# ---------------------------------------------------------------------------


def undeclared_field_census(records: DataFrame) -> DataFrame:
    """Top-level payload fields outside the declared event schema: how often, on how many sites, when."""
    text = bytes_as_text("value")
    declared = F.array(*[F.lit(n) for n in EVENT_FIELD_NAMES])
    fields = records.select(
        F.explode(F.array_except(top_level_names(text), declared)).alias("field"),
        parse_event(text).getField("wiki").alias("wiki"),
        "timestamp",
    )
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("wiki").alias("wikis"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def run_undeclared_field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return undeclared_field_census(read_table(spark, tables_dir, TOPIC_RECORDS))


# ---------------------------------------------------------------------------

QUANTILE_ACCURACY = 10_000


def payload_size_quantiles(records: DataFrame) -> DataFrame:
    """Per wiki: records with a value, and approximate 50th, 90th and 99th percentile value size."""
    sized = records.where(F.col("value").isNotNull()).select(
        parse_event(bytes_as_text("value")).getField("wiki").alias("wiki"),
        F.octet_length("value").cast("bigint").alias("size"),
    )
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return sized.groupBy("wiki").agg(F.count(F.lit(1)).alias("records"), q.alias("q")).select(
        "wiki", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def run_payload_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_size_quantiles(read_table(spark, tables_dir, TOPIC_RECORDS))


def approx_lateness_quantiles(records: DataFrame) -> DataFrame:
    """Per wiki: approximate 50th, 95th and 99th percentile of record time minus event time (seconds)."""
    event = parse_event(bytes_as_text("value"))
    late = records.select(
        event.getField("wiki").alias("wiki"),
        (epoch_seconds_of("timestamp") - event.getField("timestamp")).alias("lateness"),
    ).where(F.col("lateness").isNotNull())
    q = F.percentile_approx("lateness", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return late.groupBy("wiki").agg(F.count(F.lit(1)).alias("records"), q.alias("q")).select(
        "wiki", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def run_approx_lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_lateness_quantiles(read_table(spark, tables_dir, TOPIC_RECORDS))


# ---------------------------------------------------------------------------


def topic_lake_reconciliation(records: DataFrame, lake: DataFrame) -> DataFrame:
    """Event ids on the topic versus in the lake: counts on each side and where each id is found."""
    topic_ids = (
        records.select(parse_event(bytes_as_text("value")).getField("meta").getField("id").alias("event_id"))
        .where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("topic_records"))
    )
    lake_ids = (
        lake.select(F.col("meta").getField("id").alias("event_id"))
        .where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("lake_rows"))
    )
    joined = topic_ids.join(lake_ids, "event_id", "full_outer")
    t = F.coalesce(F.col("topic_records"), F.lit(0))
    l_ = F.coalesce(F.col("lake_rows"), F.lit(0))
    status = F.when((t > 0) & (l_ > 0), F.lit("both")).when(t > 0, F.lit("topic_only")).otherwise(F.lit("lake_only"))
    return joined.select("event_id", t.alias("topic_records"), l_.alias("lake_rows"), status.alias("status"))


def run_topic_lake_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_lake_reconciliation(
        read_table(spark, tables_dir, TOPIC_RECORDS), read_table(spark, tables_dir, LAKE_CHANGES)
    )


# ---------------------------------------------------------------------------

_SIZE_FIELDS = "wiki STRING, timestamp BIGINT, meta STRUCT<id: STRING>, length STRUCT<old: BIGINT, new: BIGINT>"


def page_size_changes(records: DataFrame) -> DataFrame:
    """Per (wiki, UTC event day): page-size changes from the payloads' ``length.old`` / ``length.new``.

    Each event id counts once (re-sent copies carry the same sizes); records
    without an id count each. A missing ``length.old`` is a page creation of
    ``length.new`` bytes.
    """
    e = F.from_json(bytes_as_text("value"), _SIZE_FIELDS)
    rows = records.select(
        e.getField("wiki").alias("wiki"),
        e.getField("timestamp").alias("timestamp"),
        e.getField("meta").getField("id").alias("event_id"),
        e.getField("length").getField("old").alias("old"),
        e.getField("length").getField("new").alias("new"),
    ).where(F.col("wiki").isNotNull() & F.col("timestamp").isNotNull() & F.col("new").isNotNull())
    events = rows.where(F.col("event_id").isNotNull()).dropDuplicates(["event_id"]).unionByName(
        rows.where(F.col("event_id").isNull())
    )
    delta = F.col("new") - F.coalesce(F.col("old"), F.lit(0))
    return events.groupBy("wiki", utc_date_of_epoch("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("edits"),
        F.count_if(F.col("old").isNull()).alias("creations"),
        F.sum(F.greatest(delta, F.lit(0))).alias("bytes_added"),
        F.sum(F.greatest(-delta, F.lit(0))).alias("bytes_removed"),
        F.sum(delta).alias("net_bytes"),
    )


def run_page_size_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_size_changes(read_table(spark, tables_dir, TOPIC_RECORDS))
