"""Data jobs over a feed folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds ``card_transactions.parquet`` and the fixed tables. Jobs
share the layers of one folder through ``DataLayers``. Each ``*_SQL``
constant states in DuckDB's dialect what the job of the same name returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens import schema as S
from cardlens.functions.parsing import label_int, lenient_double
from cardlens.ml.scaling import feature_matrix as build_feature_matrix
from cardlens.operators import cleaning, features, quality, sampling, summaries
from cardlens.operators.quantiles import approximate_quantiles
from cardlens.plans.layer_sql import CLEANED_LAYER_CTE, FEATURE_LAYER_CTE, RAW_LAYER_CTE, with_layers
from cardlens.plans.layers import DataLayers
from cardlens.sources import feed as feed_source
from cardlens.sources.catalog import Store

_V = ", ".join(S.COMPONENTS)


def _layers(spark: SparkSession, data_dir: str) -> DataLayers:
    return DataLayers.for_folder(spark, data_dir)


def lenient_numeric_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount text read as a double; unreadable text and NaN become NULL."""
    feed = feed_source.read_table(spark, data_dir, "card_transactions")
    return feed.select("txn_id", F.col("amount").alias("amount_text"), lenient_double(F.col("amount")).alias("amount"))


def label_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label text to integer class: missing is 0, fractions truncate."""
    feed = feed_source.read_table(spark, data_dir, "card_transactions")
    return feed.select("txn_id", F.col("class").alias("class_text"), label_int(F.col("class")).alias("class"))


def row_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based delivery position of every feed row."""
    feed = feed_source.read_table(spark, data_dir, "card_transactions")
    return feed_source.row_positions(feed).select("position", "txn_id", "received_at")


ROW_POSITIONS_SQL = with_layers(RAW_LAYER_CTE, "SELECT source_row_id AS position, txn_id FROM raw")


def canonical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed in canonical names and order, values unparsed."""
    feed = feed_source.read_table(spark, data_dir, "card_transactions")
    return feed_source.canonical_columns(feed, order=feed_source.DELIVERY_ORDER)


def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw layer; also stored, replacing the earlier raw rows."""
    raw = _layers(spark, data_dir).raw
    Store(spark).replace_layer(S.RAW_TABLE, raw)
    return raw


RAW_INGEST_SQL = with_layers(RAW_LAYER_CTE, "SELECT * FROM raw")


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the first available feed by priority, tagged with its name."""
    sources = feed_source.read_table(spark, data_dir, "feed_sources")
    feed = feed_source.read_table(spark, data_dir, "card_transactions")
    return feed_source.source_fallback(sources, feed)


SOURCE_FALLBACK_SQL = """
SELECT t.txn_id, t.source_file, t.received_at, t.source_name
FROM card_transactions t
JOIN (SELECT source_name FROM feed_sources WHERE available ORDER BY priority, source_name LIMIT 1) s
  ON t.source_name = s.source_name
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).dedup


EXACT_DEDUP_SQL = with_layers(
    CLEANED_LAYER_CTE, f"SELECT source_row_id, txn_id, card_id, time_seconds, amount, class, {_V}, source_name FROM dedup"
)


def time_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    dedup = _layers(spark, data_dir).dedup
    return cleaning.time_positions(dedup).select("source_row_id", "time_seconds", "position")


TIME_POSITIONS_SQL = with_layers(
    CLEANED_LAYER_CTE, "SELECT source_row_id, time_seconds, new_id AS position FROM numbered"
)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    filled = cleaning.median_impute(layers.dedup, layers.medians)
    return filled.select("source_row_id", "time_seconds", "amount", "class", *S.COMPONENTS)


MEDIAN_IMPUTE_SQL = with_layers(
    CLEANED_LAYER_CTE,
    "SELECT n.source_row_id, COALESCE(n.time_seconds, m.time_seconds) AS time_seconds, "
    "COALESCE(n.amount, m.amount) AS amount, n.class, "
    + ", ".join(f"COALESCE(n.{c}, m.{c}) AS {c}" for c in S.COMPONENTS)
    + " FROM dedup n CROSS JOIN medians m",
)


def floor_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    filled = cleaning.floor_negatives(cleaning.median_impute(layers.dedup, layers.medians))
    return filled.select("source_row_id", "time_seconds", "amount", "class", *S.COMPONENTS)


FLOOR_NEGATIVES_SQL = with_layers(
    CLEANED_LAYER_CTE,
    "SELECT n.source_row_id, greatest(COALESCE(n.time_seconds, m.time_seconds), 0.0) AS time_seconds, "
    "CASE WHEN COALESCE(n.amount, m.amount) < 0 THEN 0.0 ELSE COALESCE(n.amount, m.amount) END AS amount, n.class, "
    + ", ".join(f"COALESCE(n.{c}, m.{c}) AS {c}" for c in S.COMPONENTS)
    + " FROM dedup n CROSS JOIN medians m",
)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned layer; also stored by overwrite."""
    cleaned = _layers(spark, data_dir).cleaned
    Store(spark).replace_layer(S.CLEANED_TABLE, cleaned)
    return cleaned


CLEAN_TRANSACTIONS_SQL = with_layers(CLEANED_LAYER_CTE, "SELECT * FROM cleaned")


def cleaning_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return quality.cleaning_quality_report(layers.raw, layers.cleaned)


_MISSING = " + ".join(
    f"count(*) - count({c})" for c in ["time_seconds", "amount", *S.COMPONENTS]
)
CLEANING_QUALITY_REPORT_SQL = with_layers(
    CLEANED_LAYER_CTE,
    f"""SELECT (SELECT count(*) FROM raw) AS raw_rows, (SELECT count(*) FROM cleaned) AS cleaned_rows,
       (SELECT count(*) FROM raw) - (SELECT count(*) FROM cleaned) AS duplicate_rows_removed,
       (SELECT {_MISSING} FROM raw) AS missing_value_count,
       (SELECT avg(class) FROM cleaned) AS fraud_rate""",
)


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    out = features.amount_features(layers.cleaned, layers.amount_stats)
    return out.select("source_row_id", "log_amount", "amount_zscore", "amount_clipped")


AMOUNT_FEATURES_SQL = with_layers(FEATURE_LAYER_CTE, "SELECT source_row_id, log_amount, amount_zscore, amount_clipped FROM features")


def hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    out = features.hour_features(_layers(spark, data_dir).cleaned)
    return out.select("source_row_id", "hour_of_day", "hour_bucket", "hour_sin", "hour_cos")


HOUR_FEATURES_SQL = with_layers(FEATURE_LAYER_CTE, "SELECT source_row_id, hour_of_day, hour_bucket, hour_sin, hour_cos FROM features")


def component_summary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    out = features.component_summary(_layers(spark, data_dir).cleaned)
    return out.select("source_row_id", "v_magnitude", "pca_abs_mean", "pca_positive_share")


COMPONENT_SUMMARY_FEATURES_SQL = with_layers(
    FEATURE_LAYER_CTE, "SELECT source_row_id, v_magnitude, pca_abs_mean, pca_positive_share FROM features"
)


def hour_mean_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    out = features.hour_mean_ratio(features.hour_features(_layers(spark, data_dir).cleaned))
    return out.select("source_row_id", "hour_bucket", "amount_hour_mean_ratio")


HOUR_MEAN_RATIO_SQL = with_layers(FEATURE_LAYER_CTE, "SELECT source_row_id, hour_bucket, amount_hour_mean_ratio FROM features")


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table-wide amount statistics attached to every cleaned row."""
    layers = _layers(spark, data_dir)
    st = layers.amount_stats
    return layers.cleaned.select(
        "source_row_id",
        "amount",
        F.lit(st.median).cast("double").alias("amount_median"),
        F.lit(st.mean).cast("double").alias("amount_mean"),
        F.lit(st.std_pop).cast("double").alias("amount_std_pop"),
        F.lit(st.q995).cast("double").alias("amount_q995"),
        F.lit(st.count).cast("long").alias("row_count"),
    )


TABLE_STATISTICS_SQL = with_layers(
    CLEANED_LAYER_CTE,
    """SELECT source_row_id, amount, median(amount) OVER () AS amount_median, avg(amount) OVER () AS amount_mean,
       stddev_pop(amount) OVER () AS amount_std_pop, quantile_cont(amount, 0.995) OVER () AS amount_q995,
       count(*) OVER () AS row_count FROM cleaned""",
)


def rolling_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    out = features.sequence_features(_layers(spark, data_dir).cleaned.select("source_row_id", "time_seconds", "amount"))
    return out.select("source_row_id", "amount_rolling_mean_50", "amount_rolling_std_50")


ROLLING_AMOUNT_STATS_SQL = with_layers(
    FEATURE_LAYER_CTE, "SELECT source_row_id, amount_rolling_mean_50, amount_rolling_std_50 FROM features"
)


def sequence_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    out = features.sequence_features(_layers(spark, data_dir).cleaned.select("source_row_id", "time_seconds", "amount"))
    return out.select("source_row_id", "amount_velocity", "time_delta")


SEQUENCE_DELTAS_SQL = with_layers(FEATURE_LAYER_CTE, "SELECT source_row_id, amount_velocity, time_delta FROM features")


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature layer; also stored by overwrite with a creation time."""
    feats = _layers(spark, data_dir).features
    Store(spark).replace_layer(S.FEATURE_TABLE, feats)
    return feats


ENGINEER_FEATURES_SQL = with_layers(FEATURE_LAYER_CTE, "SELECT * FROM features")


def card_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.card_sequence_features(_layers(spark, data_dir).cleaned)


CARD_SEQUENCE_FEATURES_SQL = with_layers(
    CLEANED_LAYER_CTE,
    """SELECT source_row_id, card_id,
       CAST(row_number() OVER (PARTITION BY card_id ORDER BY time_seconds, source_row_id) - 1 AS BIGINT) AS card_txn_index,
       COALESCE(amount - lag(amount) OVER (PARTITION BY card_id ORDER BY time_seconds, source_row_id), 0.0) AS card_velocity,
       COALESCE(greatest(time_seconds - lag(time_seconds) OVER (PARTITION BY card_id ORDER BY time_seconds, source_row_id), 0.0), 0.0) AS card_time_delta,
       avg(amount) OVER (PARTITION BY card_id ORDER BY time_seconds, source_row_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS card_rolling_mean_50
       FROM cleaned WHERE card_id IS NOT NULL""",
)


def class_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.class_distribution(_layers(spark, data_dir).features)


CLASS_DISTRIBUTION_SUMMARY_SQL = with_layers(
    FEATURE_LAYER_CTE,
    "SELECT class, count(*) AS row_count, round(count(*) / (SELECT count(*) FROM features)::DOUBLE, 6) AS class_share FROM features GROUP BY class",
)


def hourly_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.hourly_fraud(_layers(spark, data_dir).features)


HOURLY_FRAUD_SUMMARY_SQL = with_layers(
    FEATURE_LAYER_CTE,
    "SELECT hour_bucket, count(*) AS transactions, CAST(sum(class) AS BIGINT) AS fraud_transactions, "
    "round(avg(amount), 2) AS avg_amount FROM features GROUP BY hour_bucket ORDER BY hour_bucket",
)


def class_filter(spark: SparkSession, data_dir: str, value: int = 1) -> DataFrame:
    feats = _layers(spark, data_dir).features
    return feats.where(F.col("class") == value).select("source_row_id", "class", "amount", "time_seconds")


CLASS_FILTER_SQL = with_layers(FEATURE_LAYER_CTE, "SELECT source_row_id, class, amount, time_seconds FROM features WHERE class = 1")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feature_matrix(_layers(spark, data_dir).features)


def earliest_rows(spark: SparkSession, data_dir: str, n: int | None = 40_000) -> DataFrame:
    return sampling.earliest_rows(_layers(spark, data_dir).placed_features, n).select("source_row_id", "position")


EARLIEST_ROWS_SQL = with_layers(
    FEATURE_LAYER_CTE,
    "SELECT source_row_id, position FROM (SELECT source_row_id, CAST(row_number() OVER (ORDER BY time_seconds, source_row_id) - 1 AS BIGINT) AS position FROM features) WHERE position < 40000",
)


def chronological_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.chronological_holdout(_layers(spark, data_dir).placed_features).select("source_row_id", "position", "split")


CHRONOLOGICAL_HOLDOUT_SQL = with_layers(
    FEATURE_LAYER_CTE,
    """SELECT source_row_id, position,
       CASE WHEN position < greatest(1, least(CAST(floor(n * 0.8) AS BIGINT), n - 1)) THEN 'train' ELSE 'test' END AS split
       FROM (SELECT source_row_id, CAST(row_number() OVER (ORDER BY time_seconds, source_row_id) - 1 AS BIGINT) AS position,
                    count(*) OVER () AS n FROM features)""",
)


def layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return quality.layer_profile(layers.raw, layers.cleaned, layers.features)


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return quality.quality_checks(layers.cleaned, layers.features)


def key_null_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return quality.key_null_constraints({"raw": layers.raw, "cleaned": layers.cleaned, "features": layers.features})


def stage_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return summaries.stage_stack(layers.raw, layers.cleaned)


STAGE_STACK_SQL = with_layers(
    CLEANED_LAYER_CTE,
    "SELECT 'raw' AS stage, source_row_id, amount FROM raw UNION ALL SELECT 'cleaned', source_row_id, amount FROM cleaned",
)


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """80-bin histogram of raw and cleaned amounts, stored as a report table."""
    layers = _layers(spark, data_dir)
    hist = summaries.amount_histogram(summaries.stage_stack(layers.raw, layers.cleaned))
    store = Store(spark)
    store.write_report("amount_histogram", hist)
    return store.read_report("amount_histogram")


AMOUNT_HISTOGRAM_SQL = with_layers(
    CLEANED_LAYER_CTE
    + """,
stack AS (SELECT 'raw' AS stage, amount FROM raw WHERE amount IS NOT NULL
          UNION ALL SELECT 'cleaned', amount FROM cleaned WHERE amount IS NOT NULL),
caps AS (SELECT stage, quantile_cont(amount, 0.995) AS cap FROM stack GROUP BY stage),
shown AS (SELECT s.stage, least(s.amount, c.cap) AS x FROM stack s JOIN caps c USING (stage)),
rng AS (SELECT min(x) AS lo, max(x) AS hi FROM shown),
binned AS (SELECT stage, CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 80)) AS INTEGER), 79) END AS bin,
                  lo, hi FROM shown CROSS JOIN rng)""",
    """SELECT stage, bin, CASE WHEN hi = lo THEN lo ELSE lo + bin * (hi - lo) / 80 END AS bin_start,
       CASE WHEN hi = lo THEN hi ELSE lo + (bin + 1) * (hi - lo) / 80 END AS bin_end, count(*) AS rows
FROM binned GROUP BY stage, bin, lo, hi""",
)


def approximate_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount median and 0.995 quantile, and component medians, in one pass."""
    dedup = _layers(spark, data_dir).dedup
    requests = {"amount": [0.5, 0.995], **{c: [0.5] for c in S.COMPONENTS}}
    return approximate_quantiles(dedup, requests, relative_error=1e-4)
