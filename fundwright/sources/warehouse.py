"""Readers for the source tables and the entities, links and settings combined in four of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundwright.functions.text import string_literal
from fundwright.sources.schemas import SCHEMAS

# The default maxFileAge skips new files that are over a week older than the newest file seen.
_UNLIMITED_DURATION = f"{10_000 * 366}d"


class Warehouse:
    """A folder that stores each table as `<name>.parquet`, either a single file or a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read a table. Its files are listed once, so all steps of a job see the same snapshot."""
        if name not in self._tables:
            reader = self.spark.read.schema(SCHEMAS[name])
            self._tables[name] = reader.parquet(f"{self.folder}/{name}.parquet")
        return self._tables[name]

    def with_tables(self, **overrides: DataFrame) -> Warehouse:
        """Return a copy with the given tables overridden, such as a dimension after a load."""
        warehouse = Warehouse(self.spark, self.folder)
        warehouse._tables = self._tables | overrides
        return warehouse

    def stream(self, name: str, bytes_per_batch: int | None = 64 * 2**30) -> DataFrame:
        """Stream a table's files, regardless of age, in size-limited micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", _UNLIMITED_DURATION
        )
        if bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        # The file source requires a plain path to be a folder; a glob can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def entities(self, database: str = "warehouse") -> DataFrame:
        """Return all entities in the given database, `warehouse` or `mart`."""
        return self.table("entities").filter(f"db_name = {string_literal(database)}")

    def ids(self, kind: str) -> DataFrame:
        """Return the IDs of warehouse entities of the given kind, as column `<kind>_id`."""
        return filter_by_kind(self.entities(), kind).selectExpr(
            f"entity_id AS {kind}_id"
        )

    def links(self, kind: str) -> DataFrame:
        """Return the bridge table or small dimension of the given kind."""
        return filter_by_kind(self.table("dated_links"), kind)

    def lookups(self, kind: str) -> DataFrame:
        """Return a code or settings lookup table. These do not grow with business volume."""
        return filter_by_kind(self.table("lookups"), kind)


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Filter a multi-source table on its `kind` discriminator column."""
    return df.filter(f"kind = {string_literal(kind)}")
