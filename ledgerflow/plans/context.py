"""Lazy access to one data root: raw objects, platform tables and contract views.

``Warehouse(spark, root)`` reads nothing up front.  Each property returns a
lazy DataFrame; contract views are the normalised form of the landed raw
objects (complete runs, latest version per key).  When the root is a store
published by the sync load, its contract and platform tables are read from
the published versions instead — partitioned by tenant and fiscal year for
the ledger, so period filters prune whole folders.  ``Warehouse.from_tables``
takes any tables as given DataFrames.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import normalise as N
from ledgerflow.sinks import changes, store
from ledgerflow.sources.readers import read_platform, read_raw
from ledgerflow.sources.schemas import PLATFORM_SCHEMAS


class Warehouse:
    """Tables under ``root``, with the state changes recorded under ``state`` (by default a published store's own)."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None,
                 state: str | None = None):
        self.spark = spark
        self._state = state
        self.root = root
        self._overrides = dict(overrides or {})

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> Warehouse:
        """A warehouse whose named tables (raw, platform or contract) are given DataFrames."""
        return cls(spark, root, tables)

    @cached_property
    def published(self) -> dict[str, str]:
        """Published table versions when the root is a sync-load store (one manifest read), else empty."""
        return store.current_versions(self.spark, self.root)

    def raw(self, table: str) -> DataFrame:
        if table in self._overrides:
            return self._overrides[table]
        return read_raw(self.spark, self.root, table)

    def platform(self, table: str) -> DataFrame:
        if table in self._overrides:
            return self._overrides[table]
        if table in self.published:
            return self.spark.read.schema(PLATFORM_SCHEMAS[table]).parquet(self.published[table])
        return read_platform(self.spark, self.root, table)

    def contract(self, target: str) -> DataFrame:
        if target in self._overrides:
            return self._overrides[target]
        if target in self.published:
            return self._stored(target, self.published[target])
        n = N.BY_TARGET[target]
        return n.current(self.raw(n.raw_table), self.sync_run)

    def _stored(self, target: str, path: str) -> DataFrame:
        n = N.BY_TARGET[target]
        return self.spark.read.schema(n.schema(self.spark)).parquet(path).select(*n.columns)

    def with_written(self, versions: dict[str, str]) -> Warehouse:
        """The same tables, but with the contract tables that a load has written, by path, instead of the landed rows."""
        written = {t: self._stored(t, path) for t, path in versions.items() if t in N.BY_TARGET}
        return Warehouse(self.spark, self.root, self._overrides | written, self._state)

    # platform tables
    @cached_property
    def state(self) -> str | None:
        """The folder whose recorded changes count for these tables."""
        return self._state or (self.root if self.published else None)

    @cached_property
    def sync_run(self) -> DataFrame:
        runs = self.platform("sync_run")
        return runs if self.state is None else changes.apply(runs, self.state, changes.RUNS)

    @cached_property
    def sync_cursor(self) -> DataFrame:
        return self.platform("sync_cursor")

    @cached_property
    def platform_event(self) -> DataFrame:
        events = self.platform("platform_event")
        if self.state is None:
            return events
        own = changes.recorded(self.spark, self.state, changes.EVENTS).select(*events.columns).dropDuplicates(["event_id"])
        return events.unionByName(own.join(events.select("event_id"), "event_id", "left_anti"))

    @cached_property
    def budget_line(self) -> DataFrame:
        return self.platform("budget_line")

    @cached_property
    def period_status(self) -> DataFrame:
        status = self.platform("period_status")
        return status if self.state is None else changes.apply(status, self.state, changes.PERIODS, insert=True)

    # contract views
    @cached_property
    def gl_entry(self) -> DataFrame:
        return self.contract("gl_entry")

    @cached_property
    def chart_of_accounts(self) -> DataFrame:
        return self.contract("chart_of_accounts")

    @cached_property
    def trial_balance(self) -> DataFrame:
        return self.contract("trial_balance")

    @cached_property
    def ap_invoice(self) -> DataFrame:
        return self.contract("ap_invoice")

    @cached_property
    def ar_invoice(self) -> DataFrame:
        return self.contract("ar_invoice")

    @cached_property
    def vendor(self) -> DataFrame:
        return self.contract("vendor")

    @cached_property
    def customer(self) -> DataFrame:
        return self.contract("customer")

    @cached_property
    def tenants(self) -> DataFrame:
        """Every tenant known to the platform (one row per tenant with a sync run)."""
        return self.sync_run.select("tenant_id").distinct()
