"""Canonical column names and feature sets shared by every layer."""

from __future__ import annotations

COMPONENTS = [f"v{i}" for i in range(1, 29)]

# The 32 canonical columns of the raw and cleaned layers, in stored order.
CANONICAL = ["source_row_id", "time_seconds", "amount", "class", *COMPONENTS]

# The 15 derived features of the feature layer, in stored order.
DERIVED_FEATURES = [
    "log_amount", "amount_zscore", "amount_clipped", "hour_of_day", "hour_bucket",
    "hour_sin", "hour_cos", "amount_hour_mean_ratio", "amount_rolling_mean_50",
    "amount_rolling_std_50", "amount_velocity", "time_delta", "v_magnitude",
    "pca_abs_mean", "pca_positive_share",
]

# The 47 columns of the feature layer, in stored order.
FEATURE_LAYER = ["source_row_id", "time_seconds", "amount", "class", *DERIVED_FEATURES, *COMPONENTS]

# Classification features (45): everything but the id and the label.
CLASSIFICATION_FEATURES = [
    "time_seconds", "amount", "log_amount", "amount_zscore", "amount_clipped",
    "hour_of_day", "hour_bucket", "hour_sin", "hour_cos", "amount_hour_mean_ratio",
    "amount_rolling_mean_50", "amount_rolling_std_50", "amount_velocity", "time_delta",
    "v_magnitude", "pca_abs_mean", "pca_positive_share", *COMPONENTS,
]

# Regression features (37): nothing derived from the amount.
REGRESSION_FEATURES = [
    "time_seconds", "hour_of_day", "hour_bucket", "hour_sin", "hour_cos", "time_delta",
    "v_magnitude", "pca_abs_mean", "pca_positive_share", *COMPONENTS,
]

# Clustering features (16).
CLUSTERING_FEATURES = [
    "log_amount", "amount_zscore", "hour_of_day", "amount_rolling_mean_50",
    "amount_rolling_std_50", "v_magnitude", "pca_abs_mean", "pca_positive_share",
    *COMPONENTS[:8],
]

# Numeric columns imputed by median after deduplication.
IMPUTED = ["time_seconds", "amount", *COMPONENTS]

# Content key of exact deduplication: all canonical columns but the id.
DEDUP_KEY = ["time_seconds", "amount", "class", *COMPONENTS]

CLASSIFICATION_EXPERIMENT = "credit_card_fraud_detection"
REGRESSION_EXPERIMENT = "credit_card_amount_regression"

# Stored relation names.
RAW_TABLE = "raw_credit_transactions"
CLEANED_TABLE = "cleaned_credit_transactions"
FEATURE_TABLE = "feature_store"
PIPELINE_RUNS = "pipeline_runs"
MODEL_RUNS = "model_runs"
CLASS_VIEW = "class_distribution_summary"
HOURLY_VIEW = "hourly_fraud_summary"
