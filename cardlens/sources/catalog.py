"""Stored tables, views, run logs and report files of the pipeline.

Five tables and two views are declared in the session catalog with their
data under one store folder (see ``session.store_dir``). Layers are replaced
on every run, logs are appended, reports are written as Parquet, JSON or
CSV files that replace earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens import schema as S
from cardlens.operators.summaries import CLASS_DISTRIBUTION_SQL, HOURLY_FRAUD_SQL
from cardlens.session import store_dir

_V_DDL = ", ".join(f"{c} DOUBLE" for c in S.COMPONENTS)
_CANONICAL_DDL = f"source_row_id BIGINT, time_seconds DOUBLE, amount DOUBLE, class INT, {_V_DDL}"
_FEATURE_DDL = (
    "source_row_id BIGINT, time_seconds DOUBLE, amount DOUBLE, class INT, "
    "log_amount DOUBLE, amount_zscore DOUBLE, amount_clipped DOUBLE, hour_of_day DOUBLE, hour_bucket INT, "
    "hour_sin DOUBLE, hour_cos DOUBLE, amount_hour_mean_ratio DOUBLE, amount_rolling_mean_50 DOUBLE, "
    "amount_rolling_std_50 DOUBLE, amount_velocity DOUBLE, time_delta DOUBLE, v_magnitude DOUBLE, "
    f"pca_abs_mean DOUBLE, pca_positive_share DOUBLE, {_V_DDL}"
)

# Declared columns of the five stored tables; audit times default to now.
TABLE_DDL = {
    S.RAW_TABLE: f"{_CANONICAL_DDL}, source_name STRING, ingested_at TIMESTAMP DEFAULT current_timestamp()",
    S.CLEANED_TABLE: f"{_CANONICAL_DDL}, cleaned_at TIMESTAMP DEFAULT current_timestamp()",
    S.FEATURE_TABLE: f"{_FEATURE_DDL}, feature_created_at TIMESTAMP DEFAULT current_timestamp()",
    S.PIPELINE_RUNS: (
        "run_id BIGINT, source_name STRING, raw_rows BIGINT, cleaned_rows BIGINT, feature_rows BIGINT, "
        "duplicate_rows_removed BIGINT, missing_value_count BIGINT, fraud_rate DOUBLE, "
        "validation_report_path STRING, completed_at TIMESTAMP DEFAULT current_timestamp()"
    ),
    S.MODEL_RUNS: (
        "model_run_id BIGINT, experiment_name STRING, model_name STRING, task_type STRING, cv_metric DOUBLE, "
        "test_metric DOUBLE, precision_value DOUBLE, recall_value DOUBLE, f1_value DOUBLE, roc_auc_value DOUBLE, "
        "rmse_value DOUBLE, mae_value DOUBLE, r2_value DOUBLE, artifacts_path STRING, "
        "created_at TIMESTAMP DEFAULT current_timestamp()"
    ),
}

AUDIT_COLUMN = {S.RAW_TABLE: "ingested_at", S.CLEANED_TABLE: "cleaned_at", S.FEATURE_TABLE: "feature_created_at"}

VIEW_SQL = {
    S.CLASS_VIEW: CLASS_DISTRIBUTION_SQL.format(features=S.FEATURE_TABLE),
    S.HOURLY_VIEW: HOURLY_FRAUD_SQL.format(features=S.FEATURE_TABLE),
}


class Store:
    """The pipeline's stored relations and files under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_dir(spark)).rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def declare(self) -> DataFrame:
        """Create the five tables if absent and recreate both views.

        Returns one row per relation: relation, kind, column_count.
        """
        for name, ddl in TABLE_DDL.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{self.path('tables', name)}'"
            )
        for name, sql in VIEW_SQL.items():
            self.spark.sql(f"DROP VIEW IF EXISTS {name}")
            self.spark.sql(f"CREATE VIEW {name} AS {sql}")
        rows = [(n, "table", len(self.spark.table(n).columns)) for n in TABLE_DDL]
        rows += [(n, "view", len(self.spark.table(n).columns)) for n in VIEW_SQL]
        return self.spark.createDataFrame(rows, "relation string, kind string, column_count int")

    def _ensure(self) -> None:
        if not self.spark.catalog.tableExists(S.RAW_TABLE) or not self.spark.catalog.tableExists(S.MODEL_RUNS):
            self.declare()

    def replace_layer(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a layer table with ``df`` in the declared column order, stamping the audit time."""
        self._ensure()
        columns = self.spark.table(name).columns
        audit = AUDIT_COLUMN[name]
        rows = df.withColumn(audit, F.current_timestamp()).select(*columns)
        rows.write.insertInto(name, overwrite=True)
        return self.spark.table(name)

    def next_id(self, table: str, column: str) -> int:
        self._ensure()
        current = self.spark.table(table).agg(F.max(column)).first()[0]
        return (current or 0) + 1

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a log table, never overwriting."""
        self._ensure()
        columns = self.spark.table(table).columns
        df.select(*columns).write.insertInto(table, overwrite=False)
        return self.spark.table(table)

    def write_report(self, name: str, df: DataFrame) -> str:
        """Store a report table as Parquet, replacing the earlier one."""
        target = self.path("reports", name)
        df.write.mode("overwrite").parquet(target)
        return target

    def read_report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path("reports", name))

    def write_json(self, name: str, df: DataFrame) -> str:
        """One JSON document per row in a single file folder, replacing the earlier one."""
        target = self.path("reports", name)
        df.coalesce(1).write.mode("overwrite").json(target)
        return target

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Headered CSV export replacing the earlier one, as gzip files; NULL is an empty field.

        Digits hardly ever repeat in longer runs, so coding them one by one is as small as a search for runs, and much faster.
        """
        target = self.path("exports", name)
        writer = df.write.mode("overwrite").option("header", True).option("nullValue", "").option("emptyValue", '""')
        writer.option("compression", "gzip").option("zlib.compress.strategy", "HUFFMAN_ONLY").csv(target)
        return target
