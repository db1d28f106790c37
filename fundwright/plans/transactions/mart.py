"""Sync warehouse data to the mart, a separate database with its own surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundwright.operators.grouping import aggregate
from fundwright.operators.keys import (
    build_crosswalk,
    translate_ids,
    with_surrogate_keys,
)
from fundwright.operators.loading import LINEAGE_SCHEMA, Lineage
from fundwright.sources.tables import Table

# Entity kinds stored in both the warehouse and the mart.
SHARED_KINDS = ("policy", "product", "fund", "unit_holder", "broker", "user")
# Id columns required to load a leg into the mart, mapped to their entity kinds.
LEG_IDS = {f"{kind}_id": kind for kind in ("policy", "product", "fund", "unit_holder")}

_ENTITY_SCHEMA = "entity_id bigint, kind string, natural_key string, user_role string, is_new boolean"
_LEG_SCHEMA = """policy_id bigint, product_id bigint, fund_id bigint, unit_holder_id bigint,
          price_date date, policy_transaction_number string, transaction_reference_number string,
          gross_amount decimal(18,2), net_amount decimal(18,2)"""


class Mart:
    """The mart's entity, transaction and quarantine data, stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.entities = Table(spark, f"{root}/entities", _ENTITY_SCHEMA)
        # Both destinations are partitions of one table, so they are written in one pass and one commit.
        schema = (
            f"{LINEAGE_SCHEMA}, {_LEG_SCHEMA}, missing_kind string, destination string"
        )
        self._legs = Table(
            spark, f"{root}/legs", schema, "destination", rebalance=False
        )

    def transactions(self) -> DataFrame:
        """Return the successfully loaded legs, with mart ids."""
        loaded_legs = self._legs.read().filter("destination = 'transactions'")
        return loaded_legs.drop("destination", "missing_kind")

    def quarantine(self) -> DataFrame:
        """Return the quarantined legs, with their warehouse ids and `missing_kind`."""
        return (
            self._legs.read().filter("destination = 'quarantine'").drop("destination")
        )

    def sync_entities(
        self, warehouse_entities: DataFrame, initial_entities: DataFrame
    ) -> None:
        """Assign surrogate keys to natural keys missing from the mart, flagged `is_new` until the next sync.

        `initial_entities` seeds the first sync; later syncs read the stored table instead.
        """
        stored = self.entities.read() if self.entities.exists() else initial_entities
        existing_entities = stored.select(
            "entity_id", "kind", "natural_key", "user_role"
        )
        missing_entities = find_missing_entities(warehouse_entities, existing_entities)
        used_ids = warehouse_entities.select("entity_id").union(
            existing_entities.select("entity_id")
        )
        new_entities = with_surrogate_keys(
            missing_entities, "entity_id", ["kind", "natural_key"], used_ids
        )
        self.entities.replace(
            existing_entities.selectExpr("*", "false AS is_new").unionByName(
                new_entities.selectExpr("*", "true AS is_new")
            )
        )

    def load_transactions(
        self,
        legs: DataFrame,
        warehouse_entities: DataFrame,
        mart_entities: DataFrame,
        lineage: Lineage,
    ) -> None:
        """Append the legs with mart ids, quarantining any with an unmatched id.

        Idempotent per batch id, so an interrupted load can be safely rerun.
        """
        projected_legs = legs.select(
            *(c for c in legs.columns if c in self._legs.schema.names)
        )
        translated_legs = translate_ids(
            projected_legs, build_crosswalk(warehouse_entities, mart_entities), LEG_IDS
        )
        legs_with_lineage = lineage.stamp(
            translated_legs, is_valid="missing_kind IS NULL"
        )
        destination_expr = "IF(is_valid, 'transactions', 'quarantine') AS destination"
        self._legs.append(
            legs_with_lineage.selectExpr("*", destination_expr), lineage.batch_id
        )


def find_missing_entities(
    warehouse_entities: DataFrame, mart_entities: DataFrame
) -> DataFrame:
    """Return natural keys of shared kinds missing from the mart, with the role of their lowest entity id."""
    join_keys = ["kind", "natural_key"]
    shared_entities = warehouse_entities.filter(F.col("kind").isin(*SHARED_KINDS))
    candidates = aggregate(
        shared_entities.filter("natural_key IS NOT NULL"),
        join_keys,
        user_role="min_by(user_role, entity_id)",
    )
    return candidates.join(
        mart_entities.select(*join_keys).distinct(), join_keys, "left_anti"
    )
