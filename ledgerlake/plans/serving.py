"""Gold served from storage: each table is built once per state of its feeds, then read.

Reports read the star schema many times over one load, so typing, key
acceptance and foreign-key joins are done once.  Every table is stored on its
own, keyed by the state of the feeds that it needs: a question about employees
reads the employee feed alone and never builds the fact.

Beside each name column of a dimension lies the name of its group
(:func:`ledgerlake.functions.text.with_group_names`), so reports group on a
plain column and Spark knows the true, small size of the dimension.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.text import spelling_map, with_group_names
from ledgerlake.operators.gold import (
    DEFAULT_AS_OF,
    FACT_COLUMNS,
    Gold,
    dim_customers,
    dim_employees,
    dim_products,
    fact_orders,
)
from ledgerlake.operators.silver import silver_customers, silver_employees, silver_products
from ledgerlake.plans.versions import current_version, file_states, new_version, read_note, write_note
from ledgerlake.session import warehouse_root
from ledgerlake.sources.feeds import FEED_COLUMNS, read_feed


def feed_states(spark: SparkSession, feed_dir: str, tables: list[str]) -> dict[str, str]:
    """For each table of a folder, a digest of its files' names, sizes and modification times.

    A table that isn't there has no files.
    """
    return {t: _key(*file_states(spark, f"{feed_dir.rstrip('/')}/{t}.parquet")) for t in tables}


def _key(*parts) -> str:
    """A short folder name that stands for all parts."""
    return hashlib.sha256("\n".join(map(str, parts)).encode()).hexdigest()[:24]


def feeds_fingerprint(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF,
                      extra_tables: tuple[str, ...] = ()) -> str:
    """Digest of the state of all feeds, and of ``extra_tables`` in the same folder, and ``as_of``.

    It begins with a digest of the folder's name (:func:`same_folder`).
    """
    states = feed_states(spark, feed_dir, [*FEED_COLUMNS, *extra_tables])
    return f"{_key(feed_dir.rstrip('/'))}-{_key(as_of, *sorted(states.items()))}"


def same_folder(a: str | None, b: str | None) -> bool:
    """Whether two fingerprints belong to one feed folder, whatever its files held."""
    return bool(a and b) and a.split("-")[0] == b.split("-")[0]


class ServedGold:
    """The star schema of a feed folder, to be used like :class:`Gold`.

    A table is built when it is first asked for and nothing is stored for its
    feeds.  A build cut short leaves no complete version and is done again;
    jobs that build the same table at once write a version each.
    """

    def __init__(self, spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None):
        self.spark, self.feed_dir, self.as_of = spark, feed_dir, as_of
        self.root = f"{(root or warehouse_root(spark)).rstrip('/')}/served_gold"

    tables = Gold.tables

    @cached_property
    def _states(self) -> dict[str, str]:
        return feed_states(self.spark, self.feed_dir, list(FEED_COLUMNS))

    def _feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.feed_dir, name)

    def _stored(self, table: str, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = f"{self.root}/{table}/{key}"
        version = current_version(self.spark, path)
        if version is None:
            df, version = build(), new_version(path)
            write_note(self.spark, version, {"schema": df.schema.jsonValue()})
            if table == "fact_orders":
                df.write.partitionBy("OrderYear").parquet(version)
            else:
                df.write.parquet(version)
        schema = T.StructType.fromJson(read_note(self.spark, version)["schema"])
        return self.spark.read.schema(schema).parquet(version)

    @cached_property
    def customers(self) -> DataFrame:
        return self._stored("dim_customers", _key(self._states["customer_feed"]), lambda: with_group_names(
            dim_customers(silver_customers(self._feed("customer_feed"))), ["Country"]))

    @cached_property
    def employees(self) -> DataFrame:
        return self._stored("dim_employees", _key(self._states["employee_feed"], self.as_of), lambda: with_group_names(
            dim_employees(silver_employees(self._feed("employee_feed")), self.as_of), ["Department"]))

    @cached_property
    def products(self) -> DataFrame:
        return self._stored("dim_products", _key(self._states["product_feed"]), lambda: with_group_names(
            dim_products(silver_products(self._feed("product_feed"))), ["Category", "Product"]))

    @cached_property
    def fact(self) -> DataFrame:
        return self._stored("fact_orders", _key(*self._states.values()), lambda: fact_orders(
            self._feed("order_feed"), self._feed("order_archive_feed"),
            self.customers, self.employees, self.products)).select(*FACT_COLUMNS)

    @property
    def fact_folder(self) -> str:
        """The stored version that ``fact`` reads."""
        self.fact  # built if it isn't there yet
        return current_version(self.spark, f"{self.root}/fact_orders/{_key(*self._states.values())}")

    @cached_property
    def order_statuses(self) -> DataFrame:
        """The spelling map of the fact's order statuses."""
        return self._stored("order_statuses", _key(*self._states.values()),
                            lambda: spelling_map(self.fact, "OrderStatus").coalesce(1))
