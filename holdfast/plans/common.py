"""Shared plumbing of the end-to-end jobs: typed inputs, clean tables, the panel."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import clean, features, labels
from holdfast.schemas import CLEAN_SCHEMAS, CLEAN_TABLES
from holdfast.sources import sinks
from holdfast.session import store_dir
from holdfast.sources.tables import read_raw


class ShopData:
    """The raw feeds in ``data_dir`` and the tables derived from them.

    Every property is a lazy DataFrame; nothing runs until an action. A
    folder of raw feeds is treated as one delivery: clean tables come from
    the store once ``raw_to_clean_load`` has loaded that folder, otherwise
    they are cleaned from the raw feeds on the fly.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, table)

    def clean_from_raw(self, name: str) -> DataFrame:
        """Clean table ``name`` computed from its raw feed."""
        raw_name, _ = CLEAN_TABLES[name]
        return clean.CLEANERS[name](self.raw(raw_name))

    def clean(self, name: str) -> DataFrame:
        """Clean table ``name``: the stored one if the load has run to its end, else from the raw feed.

        Once ``raw_to_clean_load`` has stored the clean tables for this
        folder, jobs read them instead of repeating the key deduplication.
        """
        if self.loaded:
            stored = self.spark.read.parquet(f"{self.clean_dir}/{name}")
            return stored.select(*CLEAN_SCHEMAS[name].fieldNames())
        return self.clean_from_raw(name)

    @property
    def clean_dir(self) -> str:
        return f"{self.store}/clean"

    @cached_property
    def loaded(self) -> bool:
        """Whether all clean tables of this folder are stored."""
        return sinks.is_finished(self.spark, self.clean_dir)

    @property
    def store(self) -> str:
        return store_dir(self.spark, self.data_dir)

    @cached_property
    def daily(self) -> DataFrame:
        """Sparse daily activity: one row per customer and active day."""
        return features.daily_activity(self.clean("orders"), self.clean("payments"),
                                       self.clean("events"))

    @cached_property
    def obs(self) -> DataFrame:
        """One row: the observation end."""
        return labels.observation_end(self.daily, self.clean("events").select("event_time"))

    def panel(self) -> DataFrame:
        """The dense daily customer feature panel."""
        return features.feature_panel(self.clean("orders"), self.clean("payments"),
                                      self.clean("events"))

    def panel_by_month(self) -> DataFrame:
        """The panel as spans of days within one month; ``features.panel_days`` makes its rows."""
        return features.split_by_month(features.panel_spans(self.daily))

    def labels(self) -> DataFrame:
        return labels.churn_labels_multi(self.daily, self.obs)

    def segments(self) -> DataFrame:
        return labels.customer_segments(labels.rfm_snapshot(self.daily, self.obs))
