"""Policy assignment history: brokers, consultants, sales channels and investment specialists."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundwright.operators.dated_joins import as_of_join, intersect_periods
from fundwright.operators.grouping import aggregate
from fundwright.operators.intervals import remove_overlaps
from fundwright.operators.joins import lookup_join, with_row_index
from fundwright.operators.sequences import with_previous
from fundwright.operators.skew import key_sample
from fundwright.sources.warehouse import Warehouse, filter_by_kind

IS_SPECIALIST = "user_role = 'Investment Specialist'"

# The ID of the entity that owns a dated link, by link kind.
_LINK_OWNER_ID = """CASE kind WHEN 'consultant_broker' THEN broker_id
                           WHEN 'consultant_attrs' THEN consultant_id
                           WHEN 'unit_holder_attrs' THEN unit_holder_id END"""


class ChannelKeySamples:
    """Per-table key samples for skew detection, shared by a report's joins to avoid recounting."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.assignments = key_sample(
            warehouse.table("policy_broker"), ["policy_id", "broker_id"]
        )
        self.links = _sample_link_keys(warehouse)
        self.link_histories = key_sample(
            warehouse.table("dated_links"), [_LINK_OWNER_ID]
        )
        # A consultant's weight is the sum of their brokers' weights.
        broker_weights = aggregate(
            self.assignments, ["broker_id"], _weight="sum(_weight)"
        )
        periods = get_consultant_broker_periods(warehouse)
        broker_consultants = aggregate(
            periods, ["broker_id"], team="collect_set(consultant_id)"
        )
        self.consultants = broker_weights.join(
            broker_consultants, "broker_id"
        ).selectExpr("explode(team) AS consultant_id", "_weight")


def get_consultant_broker_periods(warehouse: Warehouse) -> DataFrame:
    """Return consultant-broker assignment periods, excluding other roles such as assistants."""
    return (
        warehouse.links("consultant_broker")
        .filter("contains(back_relation, 'Broker Consultant')")
        .select("consultant_id", "broker_id", "start_date", "end_date")
    )


def consultant_channels(warehouse: Warehouse) -> DataFrame:
    """Return each consultant's sales channels with their effective dates."""
    links = warehouse.links("consultant_attrs")
    return links.select("consultant_id", "channel", "start_date", "end_date")


def channel_history(
    warehouse: Warehouse,
    cohorts: DataFrame | None = None,
    samples: ChannelKeySamples | None = None,
) -> DataFrame:
    """Return each broker assignment with its consultant, channel and previous channel.

    The consultant and channel are as of the start date. Assignments without a consultant are
    dropped before the previous channel is computed, and two consultants on the same day become
    consecutive rows. Apply date filters to the result, never the input, because the lookback for
    the previous channel is unbounded.

    `cohorts` holds distinct rows of `policy_id` and any other columns. Each row is joined to its
    policy's full history, and other policies are not sequenced. Spark pushes downstream filters on
    these columns ahead of all other work.
    """
    keys = ["policy_id"] if cohorts is None else cohorts.columns
    order_by = ["start_date", "broker_id", "consultant_id", "channel", "end_date"]
    assignments = _join_assignment_channels(
        warehouse, cohorts, samples or ChannelKeySamples(warehouse)
    )
    deduplicated = aggregate(assignments, [*keys, *order_by], copies="count(*)")
    block_keys = ["start_date", "shiftright(broker_id, 16)"]
    sequenced = with_previous(
        deduplicated, keys, order_by, block_keys, "channel", "before"
    )
    # A duplicate sorts directly after the original, so its previous channel is its own channel.
    previous_channels = (
        "array_distinct(IF(copies > 1, array(before, channel), array(before)))"
    )
    return sequenced.selectExpr(
        *keys,
        "broker_id",
        "consultant_id",
        "start_date",
        "end_date",
        "channel",
        f"explode({previous_channels}) AS previous_channel",
    )


def specialist_coverage(warehouse: Warehouse) -> DataFrame:
    """Return each investment specialist's consultants and those consultants' broker periods."""
    sample = _sample_link_keys(warehouse)
    consultant_ids = warehouse.ids("consultant")
    links = _get_specialist_links(warehouse, sample)
    links = lookup_join(
        links, consultant_ids, ["consultant_id"], "left_semi", sample=sample
    )
    periods = _flag_known_entities(
        get_consultant_broker_periods(warehouse), warehouse, "broker", sample
    )
    coverage = lookup_join(periods, links.distinct(), ["consultant_id"], sample=sample)
    columns = [*links.columns, "broker_id", "broker_known", "start_date", "end_date"]
    return coverage.select(*columns).distinct()


def get_consultant_coverage_periods(
    warehouse: Warehouse, samples: ChannelKeySamples
) -> DataFrame:
    """Return each consultant's specialists for the periods when the consultant has a known broker.

    Overlaps are removed so that as-of joins don't fan out for consultants with many brokers.
    """
    periods = remove_overlaps(
        _get_known_broker_periods(warehouse, samples.links), ["consultant_id"]
    )
    specialist_links = _get_specialist_links(warehouse, samples.links).distinct()
    return lookup_join(
        periods, specialist_links, ["consultant_id"], sample=samples.links
    )


def policy_timeline(warehouse: Warehouse) -> DataFrame:
    """Intersect each policy's broker periods with its wrap fund periods."""
    versions = warehouse.table("policy_attrs").drop("policy_creation_date")
    periods = intersect_periods(
        warehouse.table("policy_broker").distinct(), versions, ["policy_id"]
    )
    return periods.select(
        "policy_id",
        "version_id",
        "broker_id",
        "start_date",
        "end_date",
        "wrap_fund_name",
    ).distinct()


def _join_assignment_channels(
    warehouse: Warehouse, cohorts: DataFrame | None, samples: ChannelKeySamples
) -> DataFrame:
    periods = _get_known_broker_periods(warehouse, samples.links)
    periods = _flag_known_entities(
        periods, warehouse, "consultant", samples.links
    ).selectExpr(
        "IF(consultant_known, consultant_id, NULL) AS consultant_id",
        "broker_id",
        "start_date",
        "end_date",
    )
    # Entity IDs are unique, so joining on them only filters out unknown policies.
    policy_lookups = [warehouse.ids("policy"), *([] if cohorts is None else [cohorts])]
    df = with_row_index(warehouse.table("policy_broker"))
    skew_options = {"sample": samples.assignments, "spread_by": "row_index"}
    df = lookup_join(df, policy_lookups, ["policy_id"], **skew_options)
    skew_options["history_sample"] = samples.link_histories
    df = as_of_join(df, periods, ["broker_id"], "start_date", **skew_options)
    skew_options["sample"], channels = samples.consultants, consultant_channels(
        warehouse
    )
    return as_of_join(
        df, channels, ["consultant_id"], "start_date", "left", **skew_options
    )


def _sample_link_keys(warehouse: Warehouse) -> DataFrame:
    return key_sample(
        warehouse.table("dated_links"), ["consultant_id", "broker_id", "user_id"]
    )


def _get_known_broker_periods(warehouse: Warehouse, sample: DataFrame) -> DataFrame:
    periods = get_consultant_broker_periods(warehouse)
    broker_ids = warehouse.ids("broker")
    return lookup_join(periods, broker_ids, ["broker_id"], "left_semi", sample=sample)


def _get_specialist_links(warehouse: Warehouse, sample: DataFrame) -> DataFrame:
    """Return the consultant-user links whose user is an investment specialist."""
    specialists = (
        filter_by_kind(warehouse.entities(), "user")
        .filter(IS_SPECIALIST)
        .selectExpr("entity_id AS investment_specialist_id")
    )
    links = warehouse.links("consultant_user").selectExpr(
        "user_id AS investment_specialist_id",
        "channel AS specialist_channel",
        "consultant_id",
    )
    return lookup_join(
        links, specialists, ["investment_specialist_id"], "left_semi", sample=sample
    )


def _flag_known_entities(
    df: DataFrame, warehouse: Warehouse, kind: str, sample: DataFrame
) -> DataFrame:
    known_ids = warehouse.ids(kind).selectExpr("*", f"true AS {kind}_known")
    flagged = lookup_join(df, known_ids, [f"{kind}_id"], "left", sample=sample)
    return flagged.fillna({f"{kind}_known": False})
