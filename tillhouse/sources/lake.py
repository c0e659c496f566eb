"""Locations and partitioning of the data lake's tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from tillhouse.functions.times import month_start, utc_date
from tillhouse.schemas import RetailTables
from tillhouse.sources.location import Location
from tillhouse.sources.scratch import get_scratch_space
from tillhouse.sources.table import Partitioning, Table


class _Layer:
    """A directory of tables. If `file_format` is set, it applies to new and fully overwritten tables."""

    def __init__(self, folder: Location, file_format: str | None):
        self.folder = folder
        self._file_format = file_format

    def _table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        return Table(self.folder / name, partitioning, self._file_format)


class _FeedLayer(_Layer):
    """A layer with one table per feed."""

    def __init__(
        self,
        folder: Location,
        sales_partitioning: Partitioning | None,
        file_format: str | None,
    ):
        super().__init__(folder, file_format)
        self.transactions = self._table("transactions", sales_partitioning)
        self.products = self._table("products")
        self.stores = self._table("stores")

    def read(self) -> RetailTables:
        return RetailTables(
            self.transactions.read(), self.products.read(), self.stores.read()
        )


class BronzeLayer(_FeedLayer):
    """Raw feed data with lineage columns. An `incremental` layer partitions transactions by ingestion date."""

    def __init__(
        self,
        folder: Location,
        incremental: bool = False,
        file_format: str | None = None,
    ):
        super().__init__(
            folder, Partitioning("ingestion_date") if incremental else None, file_format
        )
        self.unreadable_files = self._table("unreadable_files")
        self.malformed_lines = self._table("malformed_lines")
        self.replayed = self._table("replayed", Partitioning("batch"))
        self.unhidden_files = folder / "unhidden_files"


class SilverLayer(_FeedLayer):
    """Cleaned sales and dimension tables, plus the rows quarantined during cleaning."""

    def __init__(self, folder: Location, file_format: str | None = None):
        super().__init__(folder, Partitioning("transaction_date"), file_format)
        self.quarantine = self._table("quarantine", Partitioning("run_id"))
        by_ingestion_month = Partitioning.monthly(utc_date("ingestion_ts"))
        self.current_quarantine = self._table("current_quarantine", by_ingestion_month)
        self.orphans = self._table("orphans", by_ingestion_month)
        self.releases = self._table("releases", by_ingestion_month)
        self.product_history = self._table("product_history")
        self.store_history = self._table("store_history")
        # Change log of the last merge: each affected sale with its date and customer before and after.
        self.changes = self._table("last_changes")
        # Index of the ID blocks in each date partition of the cleaned sales, so a merge can prune the others.
        self.id_blocks = self._table("id_blocks")
        # Each micro-batch's sales after deduplication, including voids, and the index of their ID blocks.
        self.winners = self._table("winners", Partitioning("stream_batch"))
        self.winner_blocks = self._table("winner_blocks")


class GoldLayer(_Layer):
    """The four data marts. An `incremental` layer partitions them so that individual days can be overwritten."""

    def __init__(
        self,
        folder: Location,
        incremental: bool = False,
        file_format: str | None = None,
    ):
        super().__init__(folder, file_format)
        by_day = Partitioning("transaction_date") if incremental else None
        by_last_purchase = (
            Partitioning.monthly("last_purchase_date") if incremental else None
        )
        self.marts = {
            "daily_store_sales": self._table("daily_store_sales", by_day),
            "category_performance": self._table("category_performance", by_day),
            "customer_summary": self._table("customer_summary", by_last_purchase),
            "region_performance": self._table("region_performance", by_day),
        }
        self.customer_months = self._table(
            "customer_months", Partitioning("sales_month")
        )
        self.customer_sketches = self._table("customer_sketches")
        self.alerts = self._table("alerts", Partitioning("run_date"))

    def read(self) -> dict[str, DataFrame]:
        return {name: table.read() for name, table in self.marts.items()}

    def held_back(self, mart_name: str) -> Table:
        """Return the table of mart rows that the serving table would reject, with the rejection reasons."""
        return self._table(f"held_back/{mart_name}")


class StreamingLayer(_Layer):
    """Tables maintained by streaming queries over the raw sales feed."""

    def __init__(self, folder: Location, file_format: str | None = None):
        super().__init__(folder, file_format)
        self.distinct_records = self._table("distinct_records")
        self.reject_rate_alerts = self._table("reject_rate_alerts")
        self.store_traffic = self._table(
            "store_traffic", Partitioning.monthly(utc_date("window_start"))
        )
        self.purchases = self._table(
            "purchases", Partitioning.monthly(utc_date("sale_time"))
        )
        # The few visits that span a month boundary go to the null partition, so a lookup for any month can find them.
        start_month = month_start(utc_date("visit_start"))
        end_month = month_start(utc_date("visit_end"))
        self.visits = self._table(
            "visits", Partitioning("month", when(start_month == end_month, end_month))
        )


class Lake(_Layer):
    """All layers of the data lake under one root directory."""

    def __init__(
        self,
        folder: Location,
        incremental: bool = False,
        file_format: str | None = None,
    ):
        super().__init__(folder, file_format)
        self.raw = folder / "raw"
        self.serving = folder / "serving"
        self.models = folder / "models"
        self.run_log = self._table("run_log", Partitioning("run_date"))
        self._incremental = incremental

    @cached_property
    def bronze(self) -> BronzeLayer:
        return BronzeLayer(self.folder / "bronze", self._incremental, self._file_format)

    @cached_property
    def silver(self) -> SilverLayer:
        return SilverLayer(self.folder / "silver", self._file_format)

    @cached_property
    def gold(self) -> GoldLayer:
        return GoldLayer(self.folder / "gold", self._incremental, self._file_format)

    @cached_property
    def live(self) -> StreamingLayer:
        return StreamingLayer(self.folder / "live", self._file_format)


def open_lake(
    spark: SparkSession,
    path: str | None = None,
    incremental: bool = False,
    file_format: str | None = None,
) -> Lake:
    """Open the lake at `path`, or an empty lake in scratch space if no path is given."""
    return Lake(
        Location(spark, path) if path else get_scratch_space(spark).folder,
        incremental,
        file_format,
    )
