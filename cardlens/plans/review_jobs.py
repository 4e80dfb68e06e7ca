"""Jobs for people who watch the feed and the models: alerts, delivery faults, money lost, drift.

Each takes (spark, data_dir) and reads the tables there. A ``*_SQL`` constant
states in DuckDB's dialect what the job of the same name returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.functions.parsing import lenient_double, nan_to_null
from cardlens.operators import sampling
from cardlens.operators.sequence import running_sums, with_positions
from cardlens.plans.layer_sql import RAW_LAYER_CTE, with_layers
from cardlens.plans.layers import DataLayers
from cardlens.schema import CLASSIFICATION_FEATURES, COMPONENTS
from cardlens.sources.feed import parsed_columns, read_table

#: Start of the feed's clock, 2026-03-02 00:00 UTC, in microseconds since 1970.
ORIGIN_MICROS = 1_772_409_600_000_000


def card_velocity_alerts(
    spark: SparkSession, data_dir: str, recent_seconds: int = 86_400, least_records: int = 5, factor: float = 3.0
) -> DataFrame:
    """Cards whose recent mean amount or number of records is far above their own history.

    Records are grouped by card and period of ``recent_seconds``. A record's
    recent past lies in its own period and the one before, which is copied in;
    earlier periods enter as running totals. So a card with a large share of
    all records is spread over its periods. Within them every total runs on from
    one end, so the time grows with a card's records, however many are recent.
    """
    content = ["card_id", "time_seconds", "amount", "class", *COMPONENTS]
    length = recent_seconds * 1_000_000
    records = (
        read_table(spark, data_dir, "card_transactions")
        .select(*parsed_columns())
        .where("card_id IS NOT NULL AND time_seconds IS NOT NULL AND amount IS NOT NULL")
        .dropDuplicates(content)
        .select("card_id", F.greatest("time_seconds", F.lit(0.0)).alias("time"), F.greatest("amount", F.lit(0.0)).alias("amount"))
        # Whole microseconds leave out a record exactly ``recent_seconds`` back.
        .withColumn("micros", F.round(F.col("time") * 1e6).cast("long"))
        .withColumn("period", F.expr(f"micros div {length}"))
    )
    totals = records.groupBy("card_id", "period").agg(F.count("*").alias("n"), F.sum("amount").alias("total"), F.min("time").alias("first"))
    # What lies in the last period, and two periods back or more, seen from each period with records.
    periods = Window.partitionBy("card_id").orderBy("period")
    last, earlier = periods.rangeBetween(-1, -1), periods.rangeBetween(Window.unboundedPreceding, -2)
    start = F.min("first").over(Window.partitionBy("card_id"))
    before = totals.select(
        "card_id", "period", start.alias("card_start"),
        *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{name}_{c}") for name, w in (("last", last), ("old", earlier)) for c in ("n", "total")],
    )
    own = records.withColumn("copied", F.lit(False))
    spread = own.unionByName(records.withColumn("period", F.col("period") + 1).withColumn("copied", F.lit(True)))
    by_time = Window.partitionBy("card_id", "period").orderBy("micros")
    so_far = by_time.rangeBetween(Window.unboundedPreceding, 0)
    past = by_time.rangeBetween(Window.unboundedPreceding, -length)
    later = Window.partitionBy("card_id", "period").orderBy(F.col("micros").desc()).rangeBetween(Window.unboundedPreceding, -1)
    copied, fresh = F.when(F.col("copied"), F.col("amount")), F.when(~F.col("copied"), F.col("amount"))
    judged = (
        spread.withColumn("rest", F.when(F.col("copied"), F.coalesce(F.sum(copied).over(later), F.lit(0.0))))
        .select(
            "*", F.count(fresh).over(so_far).alias("own_n"), F.sum(fresh).over(so_far).alias("own_total"),
            F.count("*").over(past).alias("past_n"), F.coalesce(F.sum("amount").over(past), F.lit(0.0)).alias("past_total"),
            # Amounts are not negative: the least rest is that after the latest past record.
            F.min("rest").over(past).alias("past_rest"),
        )
        .where("NOT copied")
        .join(before, ["card_id", "period"])
        .withColumn("recent_n", F.col("own_n") + F.col("last_n") - F.col("past_n"))
        .withColumn("recent_mean", (F.col("own_total") + F.coalesce("past_rest", "last_total")) / F.col("recent_n"))
        .withColumn("history_n", F.col("past_n") + F.col("old_n"))
        .where((F.col("recent_n") >= least_records) & (F.col("history_n") >= least_records))
        .withColumn("days", F.greatest((F.col("time") - recent_seconds - F.col("card_start")) / 86_400, F.lit(1.0)))
        .withColumn("amount_alert", F.col("recent_mean") > factor * (F.col("past_total") + F.col("old_total")) / F.col("history_n"))
        .withColumn("rate_alert", F.col("recent_n") > factor * F.col("history_n") / F.col("days"))
    )
    return judged.where("amount_alert OR rate_alert").groupBy("card_id").agg(
        F.count_if("amount_alert").alias("amount_alerts"), F.count_if("rate_alert").alias("rate_alerts"),
        F.min("time").alias("first_alert_time"), F.max("time").alias("last_alert_time"),
        F.max("recent_n").alias("peak_count"), F.max("recent_mean").alias("peak_mean_amount"),
    )


CARD_VELOCITY_ALERTS_SQL = with_layers(
    RAW_LAYER_CTE,
    f"""SELECT card_id, count(*) FILTER (amount_alert) AS amount_alerts, count(*) FILTER (rate_alert) AS rate_alerts,
       min(t) AS first_alert_time, max(t) AS last_alert_time, max(recent_n) AS peak_count, max(recent_mean) AS peak_mean_amount
       FROM (SELECT card_id, t, count(*) FILTER (o_t > t - 86400) AS recent_n, avg(o_a) FILTER (o_t > t - 86400) AS recent_mean,
                    count(*) FILTER (o_t <= t - 86400) AS history_n, avg(o_a) FILTER (o_t <= t - 86400) AS history_mean,
                    recent_mean > 3 * history_mean AS amount_alert,
                    recent_n > 3 * history_n / greatest((t - 86400 - min(o_t)) / 86400, 1) AS rate_alert
             FROM (SELECT row_number() OVER () AS r, card_id, greatest(time_seconds, 0) AS t FROM
                   (SELECT DISTINCT card_id, time_seconds, amount, class, {", ".join(COMPONENTS)} FROM raw
                    WHERE card_id IS NOT NULL AND time_seconds IS NOT NULL AND amount IS NOT NULL))
             JOIN (SELECT card_id, greatest(time_seconds, 0) AS o_t, greatest(amount, 0) AS o_a FROM
                   (SELECT DISTINCT card_id, time_seconds, amount, class, {", ".join(COMPONENTS)} FROM raw
                    WHERE card_id IS NOT NULL AND time_seconds IS NOT NULL AND amount IS NOT NULL)) USING (card_id)
             WHERE o_t <= t GROUP BY card_id, r, t)
       WHERE recent_n >= 5 AND history_n >= 5 AND (amount_alert OR rate_alert) GROUP BY card_id""",
)


def late_arrival_profile(spark: SparkSession, data_dir: str, late_hours: float = 1.0) -> DataFrame:
    """How many records of each feed and day of arrival came late, and by how much.

    The median takes the middle places of one global order of the late records,
    so no feed's delays meet in one task.
    """
    group = ["source_name", "received_day"]
    arrived = F.unix_micros("received_at")
    event = nan_to_null(F.col("time"))
    rows = read_table(spark, data_dir, "card_transactions").select(
        "source_name",
        F.date_from_unix_date(F.floor(arrived / 86_400_000_000).cast("int")).alias("received_day"),
        (arrived - ORIGIN_MICROS - F.round(event * 1e6).cast("long")).alias("delay"),
    )
    is_late = F.col("delay") >= int(late_hours * 3_600_000_000)
    counts = rows.groupBy(*group).agg(
        F.count("*").alias("delivered_rows"), F.count("delay").alias("timed_rows"), F.count_if(is_late).alias("late_rows"),
        (F.max(F.when(is_late, F.col("delay"))) / 3.6e9).alias("max_late_hours"),
    )
    placed = with_positions(rows.where(is_late), [*group, "delay"], "place")
    middles = placed.groupBy(*group).agg(F.min("place").alias("first"), F.max("place").alias("last")).select(
        *group, F.floor((F.col("first") + F.col("last")) / 2).alias("low"), F.ceil((F.col("first") + F.col("last")) / 2).alias("high")
    )
    medians = placed.join(middles, group).where("place IN (low, high)").groupBy(*group).agg((F.avg("delay") / 3.6e9).alias("median_late_hours"))
    return counts.join(medians, group, "left").select(
        *group, "delivered_rows", "timed_rows", "late_rows", F.try_divide("late_rows", "timed_rows").alias("late_share"), "median_late_hours", "max_late_hours"
    )


LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT source_name, CAST(received_at AS DATE) AS received_day, count(*) AS delivered_rows, count(delay) AS timed_rows,
       count(*) FILTER (delay >= 3600000000) AS late_rows, late_rows / nullif(timed_rows, 0) AS late_share,
       median(delay) FILTER (delay >= 3600000000) / 3.6e9 AS median_late_hours, max(delay) FILTER (delay >= 3600000000) / 3.6e9 AS max_late_hours
FROM (SELECT *, epoch_us(received_at) - {ORIGIN_MICROS} - CASE WHEN CAST(time AS VARCHAR) NOT ILIKE '%nan%' THEN CAST(time * 1000000 AS BIGINT) END AS delay
      FROM card_transactions)
GROUP BY ALL"""


def feed_duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and resent records of each delivered file.

    Every record (content and txn_id) has one first row, and every content one
    first record. All other rows of a record are repeats, and first rows of
    other records are resent, so counts per file are all that is needed.
    """
    content, file = ["time_seconds", "amount", "class", *COMPONENTS], ["source_name", "source_file"]
    rows = read_table(spark, data_dir, "card_transactions").select("txn_id", "received_at", *file, *parsed_columns()[1:])
    records = rows.groupBy(*content, "txn_id").agg(F.min(F.struct("received_at", "txn_id", *file)).alias("first"))
    contents = records.groupBy(*content).agg(F.min("first").alias("first"))

    def per_file(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy("first.source_name", "first.source_file").agg(F.count("*").alias(name))

    delivered = rows.groupBy(*file).agg(F.count("*").alias("delivered_rows"))
    counted = delivered.join(per_file(records, "records"), file, "left").join(per_file(contents, "contents"), file, "left").na.fill(0)
    return counted.select(
        *file, "delivered_rows", (F.col("delivered_rows") - F.col("records")).alias("repeat_rows"), (F.col("records") - F.col("contents")).alias("resent_rows"),
        ((F.col("delivered_rows") - F.col("contents")) / F.col("delivered_rows")).alias("duplicate_share"),
    )


def fraud_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each classifier's holdout result in money."""
    prices = read_table(spark, data_dir, "card_transactions").groupBy("txn_id").agg(F.max(lenient_double(F.col("amount"))).alias("price"))
    scored = read_table(spark, data_dir, "fraud_scores").join(prices, "txn_id", "left")
    amount = F.greatest(F.coalesce("price", F.lit(0.0)), F.lit(0.0))

    def total(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), amount).otherwise(0.0))

    sums = scored.groupBy("model_name").agg(
        F.count_if(F.col("label") == 1).alias("frauds"), F.count_if(F.col("price").isNull()).alias("unpriced_records"),
        total("label = 1").alias("fraud_amount"), total("label = 1 AND prediction = 1").alias("caught_amount"),
        total("label = 1 AND prediction = 0").alias("missed_amount"), total("label = 0 AND prediction = 1").alias("flagged_genuine_amount"),
    )
    return sums.withColumn("caught_share", F.coalesce(F.try_divide("caught_amount", "fraud_amount"), F.lit(0.0)))


FRAUD_LOSS_REPORT_SQL = with_layers(
    RAW_LAYER_CTE,
    """SELECT model_name, count(*) FILTER (label = 1) AS frauds, count(*) FILTER (price IS NULL) AS unpriced_records,
       coalesce(sum(a) FILTER (label = 1), 0) AS fraud_amount, coalesce(sum(a) FILTER (label = 1 AND prediction = 1), 0) AS caught_amount,
       coalesce(sum(a) FILTER (label = 1 AND prediction = 0), 0) AS missed_amount,
       coalesce(sum(a) FILTER (label = 0 AND prediction = 1), 0) AS flagged_genuine_amount,
       coalesce(caught_amount / nullif(fraud_amount, 0), 0) AS caught_share
       FROM (SELECT *, greatest(coalesce(price, 0), 0) AS a FROM fraud_scores LEFT JOIN (SELECT txn_id, max(amount) AS price FROM raw GROUP BY txn_id) USING (txn_id))
       GROUP BY model_name""",
)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of each model feature before and after the holdout cut, and the largest gap between their distributions."""
    rows = sampling.chronological_holdout(DataLayers.for_folder(spark, data_dir).placed_features)
    values = rows.select("split", *[F.col(c).cast("double").alias(c) for c in CLASSIFICATION_FEATURES]).unpivot(["split"], CLASSIFICATION_FEATURES, "feature", "value")
    sides = {name: F.when(F.col("split") == name, F.col("value")) for name in ("train", "test")}
    means = values.groupBy("feature").agg(*[F.avg(v).alias(f"{n}_mean") for n, v in sides.items()], *[F.count(v).alias(f"{n}_n") for n, v in sides.items()])
    counts = values.where("value IS NOT NULL").groupBy("feature", "value").agg(*[F.count(v).alias(n) for n, v in sides.items()])
    reached = running_sums(counts, ["value"], ["train", "test"], group=["feature"])
    gap = F.abs(F.try_divide("train_cum", "train_n") - F.try_divide("test_cum", "test_n"))
    return reached.join(means, "feature").groupBy("feature").agg(F.max(gap).alias("distance")).join(means, "feature", "right").select(
        "feature", "train_mean", "test_mean", "distance"
    )
