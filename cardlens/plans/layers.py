"""The three data layers of one feed, built once per session and reused.

Each layer is materialised once (written as Parquet under the cluster's
checkpoint folder, or a memory-and-disk cache when none is set), so the
many reports and models built on a layer do not recompute the shuffles
below it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators import cleaning, features
from cardlens.session import checkpoint_dir, materialise
from cardlens.sources import feed as feed_source

_MEMO: dict[tuple[int, str], "DataLayers"] = {}


def positioned(df: DataFrame) -> DataFrame:
    """A layer whose last shuffle is a position pass, which already wrote its rows
    to the checkpoint folder: what remains is a scan, a broadcast join and
    projections, so it is not written again. Without a checkpoint folder it is
    cached like any other layer.
    """
    if checkpoint_dir(df.sparkSession) is not None:
        return df
    return materialise(df)


class DataLayers:
    """Raw, deduplicated, cleaned and feature layers of a feed frame."""

    def __init__(self, feed: DataFrame):
        self.feed = feed

    @classmethod
    def for_folder(cls, spark: SparkSession, data_dir: str) -> "DataLayers":
        key = (id(spark.sparkContext._jsc), data_dir.rstrip("/"))
        if key not in _MEMO:
            _MEMO[key] = cls(feed_source.read_table(spark, data_dir, "card_transactions"))
        return _MEMO[key]

    @cached_property
    def raw(self) -> DataFrame:
        return positioned(feed_source.raw_ingest(self.feed))

    @cached_property
    def numbered(self) -> DataFrame:
        """The deduplicated rows with their ``position`` by time; the pass that finds it writes them once."""
        rows = cleaning.exact_dedup(self.raw)
        if checkpoint_dir(rows.sparkSession) is None:
            rows = materialise(rows)
        return positioned(cleaning.time_positions(rows))

    @cached_property
    def dedup(self) -> DataFrame:
        return self.numbered.drop("position")

    @cached_property
    def medians(self) -> dict[str, float | None]:
        return cleaning.column_medians(self.dedup)

    @cached_property
    def cleaned(self) -> DataFrame:
        cleaned, _ = cleaning.clean_transactions(self.raw, self.medians, self.numbered)
        return cleaned

    @cached_property
    def amount_stats(self) -> features.AmountStats:
        return features.amount_statistics(self.cleaned)

    @cached_property
    def placed_features(self) -> DataFrame:
        """The feature layer with each row's ``position`` in time order."""
        place = cleaning.places_in_time(self.numbered, self.medians)
        return materialise(features.engineer_features(self.cleaned, self.amount_stats, place=place))

    @cached_property
    def features(self) -> DataFrame:
        return self.placed_features.drop("position")
