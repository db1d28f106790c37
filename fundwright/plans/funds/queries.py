"""Fund dimension jobs that read a warehouse folder. Loads write to a new scratch folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundwright.defaults import FIRST_DAY, HOUSE_ASSET_MANAGER, NEXT_BATCH, REPORT_DATE
from fundwright.operators import scd2
from fundwright.operators.repair import make_contiguous
from fundwright.plans.funds import checks, history
from fundwright.plans.funds.expenses import ExpenseLedger
from fundwright.plans.funds.loader import (
    FUND_DIMENSION_SPEC,
    FundLoader,
    LoadRequest,
    evaluate_quality_gate,
    filter_by_batch,
)
from fundwright.session import new_scratch_path
from fundwright.sources.warehouse import Warehouse


def fund_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the next staged batch in lenient mode and return the full dimension."""
    loader = _create_staged_loader(spark, folder)
    loader.load(LoadRequest.from_registry(NEXT_BATCH))
    return loader.versions()


def fund_dimension_atomic_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load each pending batch in atomic mode and return the audit trail."""
    loader = _create_staged_loader(spark, folder)
    loader.load_waiting(partial(LoadRequest.from_registry, atomic=True))
    return loader.audit.read()


def fund_dimension_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Load all pending batches in order, in lenient mode, and return the full dimension."""
    loader = _create_staged_loader(spark, folder)
    loader.load_waiting(LoadRequest.from_registry)
    return loader.versions()


def stage_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected atomic and lenient load status of each pending batch."""
    return evaluate_quality_gate(Warehouse(spark, folder).table("fund_stage"))


def fund_change_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each pending batch's effect on each fund, including changes it would ignore."""
    return scd2.preview_batches(
        *_read_versions_and_staging(spark, folder), FUND_DIMENSION_SPEC
    )


def fund_history_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Build fund versions from staged changes only, keeping every effective date."""
    return history.build_history_from_changes(
        Warehouse(spark, folder).table("fund_stage")
    )


def fund_version_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the fund dimension by merging adjacent versions with identical attributes."""
    return history.compact_versions(Warehouse(spark, folder).table("fund_attrs"))


def fund_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fund dimension as an attribute-level change log."""
    return history.attribute_changes(Warehouse(spark, folder).table("fund_attrs"))


def version_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find funds and policies whose histories have gaps, overlaps or reversed dates."""
    return checks.find_history_errors(Warehouse(spark, folder))


def fund_reclassification_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return booked amounts the next batch would move between in-house and external managers."""
    before, staging = _read_versions_and_staging(spark, folder)
    after = scd2.merge_batch(
        before, filter_by_batch(staging, NEXT_BATCH), FUND_DIMENSION_SPEC
    )
    legs = Warehouse(spark, folder).table("fund_tx")
    return checks.find_reclassified_legs(legs, before, after, HOUSE_ASSET_MANAGER)


def fund_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Close gaps and trim overlaps in the fund dimension, reporting the repair made to each row."""
    return make_contiguous(Warehouse(spark, folder).table("fund_attrs"), ["fund_id"])


def fund_expense_accrual(spark: SparkSession, folder: str) -> DataFrame:
    """Accrue two years of monthly fund expenses and read them back through the catalog."""
    warehouse = Warehouse(spark, folder)
    ledger = ExpenseLedger(spark, new_scratch_path(spark, "expenses"))
    ledger.accrue(
        warehouse.table("fund_tx"),
        warehouse.table("fund_attrs"),
        FIRST_DAY,
        REPORT_DATE,
    )
    return spark.table(ledger.name)


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate staging to the one row per batch and fund that a load would use."""
    return scd2.get_latest_changes(
        Warehouse(spark, folder).table("fund_stage"), FUND_DIMENSION_SPEC
    )


def scd2_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Return the existing versions each pending batch would correct or split if loaded alone."""
    affected = _classify_staged_changes(spark, folder).filter("effect IS NOT NULL")
    return affected.selectExpr(
        "staged_batch_id AS batch_id", "fund_id", "version_id", "effect"
    )


def scd2_correct(spark: SparkSession, folder: str) -> DataFrame:
    """Return the corrected versions each pending batch would produce if loaded alone."""
    return scd2.revise_existing_versions(
        _classify_staged_changes(spark, folder).filter("effect = 'correct'"),
        FUND_DIMENSION_SPEC,
    )


def scd2_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the successor versions each pending batch's splits would create if loaded alone."""
    return scd2.build_successor_versions(
        _classify_staged_changes(spark, folder), FUND_DIMENSION_SPEC
    )


def scd2_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """Return the initial versions each pending batch would insert for new funds if loaded alone."""
    versions, staging = _read_versions_and_staging(spark, folder)
    return scd2.build_initial_versions(
        versions,
        scd2.get_latest_changes(staging, FUND_DIMENSION_SPEC),
        FUND_DIMENSION_SPEC,
    )


def purge_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load the next staged batch and return the rows remaining in staging."""
    loader = _create_staged_loader(spark, folder)
    loader.load(LoadRequest.from_registry(NEXT_BATCH))
    return loader.staged()


def _classify_staged_changes(spark: SparkSession, folder: str) -> DataFrame:
    versions, staging = _read_versions_and_staging(spark, folder)
    return scd2.classify_changes(
        versions,
        scd2.get_latest_changes(staging, FUND_DIMENSION_SPEC),
        FUND_DIMENSION_SPEC,
    )


def _read_versions_and_staging(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, folder)
    return warehouse.table("fund_attrs"), warehouse.table("fund_stage")


def _create_staged_loader(spark: SparkSession, folder: str) -> FundLoader:
    versions, staging = _read_versions_and_staging(spark, folder)
    loader = FundLoader(spark, new_scratch_path(spark, "funds"), versions)
    loader.stage(staging, "opening")
    return loader
