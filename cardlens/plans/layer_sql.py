"""SQL statements of what each data layer holds, in DuckDB's dialect, over the feed table.

These are test oracles: plain window-function and GROUP BY statements of what
each layer holds, run by DuckDB over ``card_transactions`` registered as a
view. The Spark jobs compute the same rows without single-task windows.
"""

from cardlens.schema import COMPONENTS

_V_LIST = ", ".join(COMPONENTS)
# NaN cells are missing; the text test also catches NaN bit patterns that isnan misses.
_V_NULL = ",\n         ".join(f"CASE WHEN CAST({c} AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE {c} END AS {c}" for c in COMPONENTS)
_V_IMPUTE = ",\n         ".join(f"COALESCE(n.{c}, m.{c}) AS {c}" for c in COMPONENTS)
_V_ORDER = ", ".join(f"{c} NULLS FIRST" for c in COMPONENTS)
_V_MEDIANS = ", ".join(f"median({c}) AS {c}" for c in COMPONENTS)
_V_SQUARES = " + ".join(f"COALESCE({c}*{c}, 0)" for c in COMPONENTS)
_V_ABS = " + ".join(f"COALESCE(abs({c}), 0)" for c in COMPONENTS)
_V_PRESENT = " + ".join(f"(CASE WHEN {c} IS NOT NULL THEN 1 ELSE 0 END)" for c in COMPONENTS)
_V_POSITIVE = " + ".join(f"(CASE WHEN {c} > 0 THEN 1 ELSE 0 END)" for c in COMPONENTS)

# Text that is a plain decimal number after trimming white space.
_READABLE = "regexp_full_match(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"


def _lenient(x: str) -> str:
    cond = _READABLE.format(x=x)
    return f"(CASE WHEN {cond} THEN CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END)"


RAW_LAYER_CTE = f"""
raw AS (
  SELECT CAST(row_number() OVER (ORDER BY received_at, txn_id, source_file NULLS FIRST, card_id NULLS FIRST, time NULLS FIRST, amount NULLS FIRST, class NULLS FIRST, {_V_ORDER}) - 1 AS BIGINT) AS source_row_id,
         txn_id, card_id,
         CASE WHEN CAST(time AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE time END AS time_seconds,
         {_lenient('amount')} AS amount,
         CAST(COALESCE(CASE WHEN abs({_lenient('class')}) < 2147483648 THEN trunc({_lenient('class')}) END, 0) AS INTEGER) AS class,
         {_V_NULL},
         source_name
  FROM card_transactions
)"""

CLEANED_LAYER_CTE = RAW_LAYER_CTE + f""",
dedup AS (
  SELECT min(source_row_id) AS source_row_id, arg_min_null(txn_id, source_row_id) AS txn_id,
         arg_min_null(card_id, source_row_id) AS card_id, arg_min_null(source_name, source_row_id) AS source_name,
         time_seconds, amount, class, {_V_LIST}
  FROM raw
  GROUP BY time_seconds, amount, class, {_V_LIST}
),
medians AS (
  SELECT median(time_seconds) AS time_seconds, median(amount) AS amount, {_V_MEDIANS} FROM dedup
),
numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY time_seconds ASC NULLS LAST, source_row_id) - 1 AS BIGINT) AS new_id, * FROM dedup
),
cleaned AS (
  SELECT n.new_id AS source_row_id, n.source_row_id AS raw_row_id, n.card_id,
         CASE WHEN COALESCE(n.time_seconds, m.time_seconds) < 0 THEN 0.0 ELSE COALESCE(n.time_seconds, m.time_seconds) END AS time_seconds,
         CASE WHEN COALESCE(n.amount, m.amount) < 0 THEN 0.0 ELSE COALESCE(n.amount, m.amount) END AS amount,
         n.class,
         {_V_IMPUTE}
  FROM numbered n CROSS JOIN medians m
)"""

FEATURE_LAYER_CTE = CLEANED_LAYER_CTE + f""",
amount_stats AS (
  SELECT avg(amount) AS mean, stddev_pop(amount) AS std, quantile_cont(amount, 0.995) AS q995 FROM cleaned
),
hours AS (
  SELECT c.*, fmod(c.time_seconds / 3600.0, 24.0) AS hour_of_day FROM cleaned c
),
bucket_means AS (
  SELECT CAST(floor(hour_of_day) AS INTEGER) AS hour_bucket, avg(amount) AS bucket_mean FROM hours GROUP BY 1
),
seq AS (
  SELECT h.*,
         count(*) OVER w AS cnt,
         avg(amount) OVER w AS rmean,
         stddev_pop(amount) OVER w AS rstd,
         lag(amount) OVER (ORDER BY time_seconds, source_row_id) AS prev_amount,
         lag(time_seconds) OVER (ORDER BY time_seconds, source_row_id) AS prev_time,
         row_number() OVER (ORDER BY time_seconds, source_row_id) - 1 AS pos
  FROM hours h
  WINDOW w AS (ORDER BY time_seconds, source_row_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
backfill AS (SELECT max(CASE WHEN pos = 4 THEN rmean END) AS head_mean FROM seq),
features AS (
  SELECT s.source_row_id, s.time_seconds, s.amount, s.class,
         ln(1 + s.amount) AS log_amount,
         (s.amount - st.mean) / (CASE WHEN st.std = 0 OR st.std IS NULL THEN 1 ELSE st.std END) AS amount_zscore,
         least(s.amount, st.q995) AS amount_clipped,
         s.hour_of_day,
         CAST(floor(s.hour_of_day) AS INTEGER) AS hour_bucket,
         sin(2 * pi() * s.hour_of_day / 24) AS hour_sin,
         cos(2 * pi() * s.hour_of_day / 24) AS hour_cos,
         s.amount / (b.bucket_mean + 0.000001) AS amount_hour_mean_ratio,
         CASE WHEN s.cnt >= 5 THEN s.rmean ELSE bf.head_mean END AS amount_rolling_mean_50,
         CASE WHEN s.cnt >= 5 THEN s.rstd ELSE 0.0 END AS amount_rolling_std_50,
         COALESCE(s.amount - s.prev_amount, 0.0) AS amount_velocity,
         COALESCE(greatest(s.time_seconds - s.prev_time, 0.0), 0.0) AS time_delta,
         sqrt({_V_SQUARES}) AS v_magnitude,
         CASE WHEN ({_V_PRESENT}) > 0 THEN ({_V_ABS}) / ({_V_PRESENT}) END AS pca_abs_mean,
         ({_V_POSITIVE}) / 28.0 AS pca_positive_share,
         {_V_LIST}
  FROM seq s CROSS JOIN amount_stats st CROSS JOIN backfill bf
  JOIN bucket_means b ON b.hour_bucket = CAST(floor(s.hour_of_day) AS INTEGER)
)"""


def with_layers(cte: str, select: str) -> str:
    """A full statement: the layer CTEs followed by a final SELECT."""
    return "WITH " + cte.strip() + "\n" + select
