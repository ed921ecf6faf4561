"""Locations of the tables the composed jobs read and write."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from storylens.sources import storage


@dataclass(frozen=True)
class Warehouse:
    """Folders of one deployment.

    ``landing_root`` holds JSON Lines landings partitioned by ``run_date``;
    ``processed_root`` the processed Parquet partitions; ``stories_path`` the
    insert-only stories table, partitioned by the date that loaded a row; ``daily_stats_path`` the roll-up partitioned
    by ``stat_date``; ``runs_path`` the per-date run log; ``staging_root``
    typed copies of landings that several steps read; ``mirror_root`` an
    optional second copy of each landing.
    """

    landing_root: str
    processed_root: str
    stories_path: str
    daily_stats_path: str
    runs_path: str
    staging_root: str
    mirror_root: str | None = None
    catalog: dict = field(default_factory=dict, compare=False)

    @classmethod
    def under(cls, base: str, mirror: bool = False) -> Warehouse:
        b = base.rstrip("/")
        return cls(f"{b}/landing", f"{b}/processed", f"{b}/stories", f"{b}/daily_stats",
                   f"{b}/runs", f"{b}/staging", f"{b}/mirror" if mirror else None)

    def initialize(self, stories: DataFrame, daily_stats: DataFrame) -> None:
        """Create the stories and daily_stats tables from existing rows."""
        storage.create_stories_table(stories, self.stories_path)
        storage.create_daily_stats_table(daily_stats, self.daily_stats_path)

    def register(self, spark: SparkSession, database: str | None = None) -> tuple[str, str]:
        """Register the stories and daily_stats folders as catalog tables.

        Later loads and daily_stats upserts then also recover the tables' partitions,
        so readers of the catalog tables see every written date.
        """
        names = storage.ensure_tables(spark, self.stories_path, self.daily_stats_path, database)
        self.catalog["stories"], self.catalog["daily_stats"] = names
        return names

    @property
    def stories_table(self) -> str | None:
        return self.catalog.get("stories")

    @property
    def daily_stats_table(self) -> str | None:
        return self.catalog.get("daily_stats")

    def stories(self, spark: SparkSession, with_load_date: bool = False) -> DataFrame:
        return storage.read_stories_table(spark, self.stories_path, with_load_date)

    def daily_stats(self, spark: SparkSession) -> DataFrame:
        return storage.read_daily_stats_table(spark, self.daily_stats_path)
