"""Compare skew-resistant operators with naive equivalents on skewed, heavily partitioned data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from fundwright.functions.dates import OPEN_END, OPEN_START
from fundwright.operators import dated_joins
from fundwright.operators.dated_joins import as_of_join, intersect_periods
from fundwright.operators.intermediate import (
    has_small_sources,
    materialize,
    materialize_partitions,
)
from fundwright.operators.intervals import compute_coverage
from fundwright.operators.joins import lookup_join
from fundwright.operators.keys import (
    build_crosswalk,
    translate_ids,
    with_surrogate_keys,
)
from fundwright.operators.loading import validate_required
from fundwright.operators.repair import make_contiguous
from fundwright.operators.sequences import (
    with_previous,
    with_rank,
    with_running_aggregates,
)
from fundwright.operators.skew import key_sample
from tests.support import (
    LARGE_TABLE_CONF,
    assert_tables_equal,
    configured,
    day,
    make_df,
    rows,
)

SKEWED_SCHEMA = "id bigint, owner int, step int, amount bigint"


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(2)
    keys = [0] * 6 + [None, 1, 2, 3]
    values = [None, *range(-5, 6)]
    records = [
        (n, rng.choice(keys), rng.choice([None, *range(40)]), rng.choice(values))
        for n in range(3000)
    ]
    return make_df(SKEWED_SCHEMA, records)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, as_if_large, how):
    lookup = make_df(
        "owner bigint, label string", [(0, "a"), (0, "b"), (1, "c"), (None, "d")]
    )
    expected = skewed.join(lookup, skewed.owner == lookup.owner, how).drop(lookup.owner)
    assert_tables_equal(lookup_join(skewed, lookup, ["owner"], how), expected)


def test_salted_join_supports_map_and_variant_columns(skewed, as_if_large):
    facts = skewed.selectExpr(
        "*", "array(map('n', id)) AS `a.b`", "parse_json('7') AS detail"
    )
    joined = lookup_join(facts, make_df("owner int", [(0,), (1,)]), ["owner"])
    actual = joined.selectExpr("`a.b`[0]['n']", "INT(detail)")
    assert rows(actual) == rows(skewed.filter("owner IN (0, 1)").selectExpr("id", "7"))


def test_salted_join_spreads_duplicate_rows_evenly_across_partitions(
    spark, as_if_large
):
    facts = spark.range(60_000, numPartitions=24).selectExpr(
        "IF(id % 3 = 0, -1, id) AS owner"
    )
    with configured({"spark.sql.shuffle.partitions": "16"}):
        joined = lookup_join(
            facts, make_df("owner bigint", [(-1,), (1,)]), ["owner"], "left"
        )
        partition_sizes = Counter(rows(joined.selectExpr("spark_partition_id()")))
    assert (
        sum(partition_sizes.values()) == 60_000
        and max(partition_sizes.values()) < 60_000 / 8
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_as_of_join_with_hot_key_matches_range_join(
    skewed, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(dated_joins, "VERSIONS_PER_TASK", 10)
    start = "date_add(DATE '2024-01-01', 7 * step)"
    history = materialize(skewed).selectExpr(
        "owner",
        "id",
        f"{start} AS start_date",
        f"date_add({start}, INT(amount)) AS end_date",
    )
    days = [None, *(day("2023-12-30") + timedelta(n) for n in range(20))]
    facts = make_df(
        "owner int, due date", [(o, d) for o in (0, 0, 1, 9, None) for d in days]
    )
    in_range = facts.due.between(history.start_date, history.end_date)
    expected = facts.join(history, (facts.owner == history.owner) & in_range, how)
    actual = as_of_join(facts, history, ["owner"], "due", how)
    assert_tables_equal(actual, expected.select(facts.owner, *actual.columns[1:]))


def test_intersect_periods_joins_long_histories_by_bucket(spark):
    def make_history(days):
        start = "date_add(DATE '1900-01-01', INT(id))"
        dates = (f"{start} AS start_date", f"date_add({start}, {days - 1}) AS end_date")
        versions = spark.range(0, 300_000, days).selectExpr("1 AS owner", *dates)
        unbounded = make_df(
            "owner int, start_date date, end_date date", [(1, OPEN_START, OPEN_END)]
        )
        return materialize(versions.union(unbounded))

    # Without bucketing, pairing all versions would take 15 billion comparisons.
    periods = intersect_periods(make_history(2), make_history(3), ["owner"])
    assert periods.count() == 200_000 + 150_000 + 100_000 + 1


def test_hot_key_in_lookup_is_spread_across_partitions(spark, as_if_large):
    lookup = spark.range(60_000).selectExpr("IF(id % 3 = 0, 0, id) AS owner", "id")
    facts = spark.range(60_000).toDF("owner")
    with configured({"spark.sql.shuffle.partitions": "16"}):
        joined = lookup_join(facts, lookup, ["owner"], lookup_sample=key_sample(lookup))
        partition_sizes = Counter(rows(joined.selectExpr("spark_partition_id()")))
    assert (
        sum(partition_sizes.values()) == 60_000
        and max(partition_sizes.values()) < 60_000 / 8
    )


def get_max_partition_rows(df):
    return max(count for _, count in rows(df.groupBy(F.spark_partition_id()).count()))


def test_hot_key_on_alternating_rows_is_salted_at_default_sampling_rate(spark):
    ids = spark.range(60_000, numPartitions=1)
    facts = materialize(ids.selectExpr("id", "IF(id % 2 = 1, -1, id) AS owner"))
    with configured(LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "16"}):
        joined = lookup_join(facts, make_df("owner bigint", [(-1,)]), ["owner"], "left")
        assert get_max_partition_rows(joined) < 60_000 / 6
        assert 400 < key_sample(facts).count() < 800


@pytest.mark.parametrize("settings", [{}, LARGE_TABLE_CONF])
def test_joins_preserve_columns_that_collide_with_internal_names(settings):
    left_cols = ["_salt", "_lookup_owner", "__lane", "_keys"]
    right_cols = ["__salt", "_bucket", "_weight"]
    facts = make_df("owner int, due date", [(1, "2024-01-01")])
    facts = materialize(facts.withColumns({name: F.lit(name) for name in left_cols}))
    history = make_df(
        "owner int, start_date date, end_date date", [(1, OPEN_START, OPEN_END)]
    )
    history = materialize(
        history.withColumns({name: F.lit(name) for name in right_cols})
    )
    with configured(settings):
        equi_join = lookup_join(
            facts, history, ["owner"], "left", lookup_sample=key_sample(history)
        )
        for joined in (equi_join, as_of_join(facts, history, ["owner"], "due", "left")):
            assert rows(joined.drop("owner", "due", "start_date", "end_date")) == [
                (*left_cols, *right_cols)
            ]


@pytest.mark.parametrize("when", [None, "step = wanted"])
def test_left_join_salted_on_both_sides_emits_unmatched_rows_once(
    skewed, as_if_large, when
):
    lookup = skewed.filter("step != 7 OR id < 200").union(
        make_df(SKEWED_SCHEMA, [(0, 0, 77, 0)])
    )
    records = [
        (owner, step) for owner in (0, 0, 1, 9, None) for step in (None, 3, 7, 77, 99)
    ]
    facts = make_df("owner int, wanted int", records)
    expected = facts.join(
        lookup, (facts.owner == lookup.owner) & F.expr(when or "true"), "left"
    )
    actual = lookup_join(
        facts, lookup, ["owner"], "left", when, lookup_sample=key_sample(lookup)
    )
    assert_tables_equal(actual, expected.drop(lookup.owner))


def test_two_skewed_histories_share_a_shuffle_without_duplicates(
    skewed, as_if_large, monkeypatch
):
    monkeypatch.setattr(dated_joins, "VERSIONS_PER_TASK", 3)
    start = "date_add(DATE '2024-01-01', 7 * step)"
    dates = (f"{start} AS start_date", f"date_add({start}, INT(amount)) AS end_date")
    histories = [
        materialize(
            skewed.filter(predicate).selectExpr("owner", f"id AS id{n}", *dates)
        )
        for n, predicate in enumerate(
            ["id % 3 = 0 AND step != 1", "id % 3 != 0 AND step != 2"]
        )
    ]
    days = [day("2023-12-31") + timedelta(n) for n in range(20)]
    expected = facts = make_df(
        "owner int, due date", [(o, d) for o in (0, 0, 1, None) for d in days]
    )
    for history in histories:
        condition = F.expr("owner = other AND due BETWEEN start_date AND end_date")
        expected = expected.join(
            history.withColumnRenamed("owner", "other"), condition, "left"
        )
        expected = expected.drop("other", "start_date", "end_date")
    assert_tables_equal(
        as_of_join(facts, histories, ["owner"], "due", "left"), expected
    )


def count_candidate_pairs(facts, history):
    """Count the fact-version pairs in an as-of join before the date predicate is applied."""

    def join_without_date_filter(
        facts, lookups, keys, how, conditions, *args, **kwargs
    ):
        equalities = [condition.split(" AND ", 2)[2] for condition in conditions]
        return lookup_join(facts, lookups, keys, how, equalities, *args, **kwargs)

    with patch.object(dated_joins, "lookup_join", join_without_date_filter):
        return as_of_join(facts, history, ["owner"], "due").count()


def test_candidate_pairs_per_fact_stay_bounded_as_histories_grow(spark):
    def make_daily_df(days, step):
        due = "date_add(DATE '2000-01-01', INT(id DIV 1000))"
        return spark.range(0, 1000 * days, step).selectExpr(
            "id % 1000 AS owner", f"{due} AS due"
        )

    with configured(LARGE_TABLE_CONF):
        for days in (1000, 4000):
            history = make_daily_df(days, 1).selectExpr(
                "owner", "due AS start_date", "due AS end_date"
            )
            facts, history = make_daily_df(days, days // 10 + 1), materialize(history)
            assert as_of_join(facts, history, ["owner"], "due").count() == facts.count()
            assert count_candidate_pairs(facts, history) < 80 * facts.count()


def test_outlier_dates_and_long_gaps_do_not_skew_buckets(as_if_large):
    bursts = [
        day(start) + timedelta(n)
        for start in ("1968-06-01", "2021-01-01")
        for n in range(999)
    ]
    days = [day("1624-03-04"), *bursts, day("9024-03-04"), OPEN_END]
    periods = [*zip(days, days), (OPEN_START, bursts[500]), (bursts[1500], OPEN_END)]
    versions = make_df(
        "owner int, start_date date, end_date date", [(1, *p) for p in periods]
    )
    history = materialize(
        versions.selectExpr("*", "start_date AS since", "end_date AS until")
    )
    facts = make_df("owner int, due date", [(1, due) for due in days])
    expected = sorted(
        (1, due, *p) for due in days for p in periods if p[0] <= due <= p[1]
    )
    assert rows(as_of_join(facts, history, ["owner"], "due")) == expected
    assert count_candidate_pairs(facts, history) < 50 * len(days)


def test_as_of_join_requires_a_join_key(skewed):
    with pytest.raises(ValueError, match="at least one key"):
        as_of_join(skewed, skewed, [], "step")


def test_small_partition_of_large_table_is_detected_as_small(spark):
    df = spark.range(100_000).selectExpr("id", "IF(id < 3, 'few', 'many') AS kind")
    partitions = materialize_partitions(df, "kind", ["few", "many", "none"])
    assert (
        rows(partitions["few"]) == [(0,), (1,), (2,)] and rows(partitions["none"]) == []
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        assert has_small_sources(partitions["few"]) and not has_small_sources(
            partitions["many"]
        )


def test_with_previous_matches_lag_across_nested_blocks(skewed, as_if_large):
    lag_expr = "lag(amount) OVER (PARTITION BY owner ORDER BY step, id) AS before"
    blocks = ["step DIV 7", "step", "id DIV 500"]
    actual = with_previous(
        skewed, ["owner"], ["step", "id"], blocks, "amount", "before"
    )
    assert_tables_equal(actual, skewed.selectExpr("*", lag_expr))


@pytest.mark.parametrize("keys", [[], ["owner"]])
def test_running_aggregates_match_window_functions_across_partitions(
    skewed, as_if_large, keys
):
    window = f"OVER ({'PARTITION BY owner' if keys else ''} ORDER BY step, id)"
    expected = skewed.selectExpr(
        "*",
        f"coalesce(sum(amount) {window}, 0) AS total",
        f"max(amount * id) {window} AS high",
        f"min(amount * id) {window} AS low",
    )
    aggregates = {
        "total": ("sum", "amount"),
        "high": ("max", "amount * id"),
        "low": ("min", "amount * id"),
    }
    assert_tables_equal(
        with_running_aggregates(skewed, keys, ["step", "id"], **aggregates), expected
    )


def test_ties_share_a_rank_across_partitions(skewed, as_if_large):
    df = skewed.filter("amount IS NOT NULL")
    expected = df.selectExpr(
        "*", "rank() OVER (PARTITION BY owner ORDER BY amount DESC) AS place"
    )
    assert_tables_equal(with_rank(df, ["owner"], "amount", ["id"], "place"), expected)


def test_coverage_counts_active_rows_per_day():
    rng = random.Random(3)
    base_date = day("2024-01-01")
    starts = [
        (rng.randrange(5), base_date + timedelta(rng.randrange(60))) for _ in range(60)
    ]
    history = [
        (key, start, start + timedelta(rng.randrange(-2, 7))) for key, start in starts
    ]

    def expand_days(key, start, end):
        return [(key, start + timedelta(n)) for n in range((end - start).days + 1)]

    df = make_df("owner int, start_date date, end_date date", history)
    periods = rows(compute_coverage(df, ["owner"], depth="1"))
    actual = [
        (key_day, depth)
        for *period, depth in periods
        for key_day in expand_days(*period)
        if depth
    ]
    assert actual == sorted(
        Counter(key_day for row in history for key_day in expand_days(*row)).items()
    )


def test_coverage_handles_open_ended_intervals():
    df = make_df(
        "owner int, start_date date, end_date date", [(1, OPEN_START, OPEN_END)] * 2
    )
    assert rows(compute_coverage(df, ["owner"], depth="1")) == [
        (1, OPEN_START, OPEN_END, 2)
    ]


def test_make_contiguous_changes_only_gaps_and_overlaps():
    rng = random.Random(4)
    base_date = day("2024-01-01")
    days = (base_date + timedelta(rng.randrange(40)) for _ in range(300))
    starts = [(n, rng.randrange(60), start) for n, start in enumerate(days)]
    history = [
        (*row, row[2] + timedelta(rng.choice([-1, 0, 2, 5, 30]))) for row in starts
    ]
    df = make_df(
        "version_id bigint, owner int, start_date date, end_date date", history
    )

    def index_by_day(versions):
        active_versions = defaultdict(list)
        for version, owner, start, end, *_ in versions:
            for n in range((end - start).days + 1):
                active_versions[owner, start + timedelta(n)].append((start, version))
        return active_versions

    before = index_by_day(history)
    after = index_by_day(rows(make_contiguous(df, ["owner"])))
    assert before.keys() <= after.keys()
    for (owner, date), [(_, version)] in list(after.items()):
        candidates = before.get((owner, date)) or after[owner, date - timedelta(1)]
        assert version == max(candidates)[1]
        has_later_date = any(
            key == owner and other_date > date for key, other_date in before
        )
        assert ((owner, date + timedelta(1)) in after) == has_later_date


def test_enclosing_version_resumes_after_nested_version():
    history = [(1, 7, "2020-01-01", OPEN_END), (2, 7, "2024-03-01", "2024-03-01")]
    df = make_df(
        "version_id bigint, owner int, start_date date, end_date date", history
    )
    assert rows(make_contiguous(df, ["owner"]).drop("owner")) == [
        (1, day("2020-01-01"), day("2024-02-29"), "shortened"),
        (1, day("2024-03-02"), OPEN_END, "resumed"),
        (2, day("2024-03-01"), day("2024-03-01"), None),
    ]


def test_surrogate_keys_are_unique_unused_and_deterministic(spark):
    existing_df = make_df("number bigint", [(-4,), (70,)])
    new_df = spark.range(20_000)
    assigned = rows(with_surrogate_keys(new_df, "number", ["id"], existing_df))
    keys = {key for _, key in assigned}
    assert len(keys) == 20_000 and min(keys) > 70
    assert (
        rows(with_surrogate_keys(new_df.repartition(3), "number", ["id"], existing_df))
        == assigned
    )


def test_translate_ids_fans_out_matches_and_emits_unmatched_rows_once():
    schema = "entity_id bigint, kind string, natural_key string"
    source = make_df(
        schema, [(1, "a", "x"), (2, "b", "x"), (3, "b", None), (4, "c", "z")]
    )
    target = make_df(
        schema, [(11, "a", "x"), (12, "a", "x"), (21, "b", "x"), (31, "b", None)]
    )
    ids = make_df(
        "a_id bigint, b_id bigint, c_id bigint", [(1, 2, 4), (1, 3, 4), (2, None, None)]
    )
    crosswalk = build_crosswalk(source, target)
    result = translate_ids(ids, crosswalk, {"a_id": "a", "b_id": "b"}, {"c_id": "c"})
    assert rows(result) == [
        (1, 3, 4, "b"),
        (2, None, None, "a"),
        (11, 21, None, None),
        (12, 21, None, None),
    ]


def test_validate_required_reports_missing_fields():
    df = make_df("n int, name string", [(0, "a"), (1, ""), (None, None)])
    assert rows(
        validate_required(df, ["n", "name"]), "n", "missing_fields", "is_valid"
    ) == [
        (None, ["n", "name"], False),
        (0, [], True),
        (1, ["name"], False),
    ]


def test_lookup_join_handles_keys_that_overflow_the_fact_key_type(as_if_large):
    facts = make_df("key int, n int", [(7, n) for n in range(200)])
    lookup = make_df("key bigint, name string", [(7, "busy"), (2**32 + 7, "too wide")])
    assert rows(lookup_join(facts, lookup, ["key"]), "name") == [("busy",)] * 200
