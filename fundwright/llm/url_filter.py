"""Filter URLs by host and path against allowlists and blocklists of any size.

Each URL is expanded into the `host suffix + path prefix` expressions that a rule could match. These
are equi-joined to the rules on the first four bytes of their SHA-256 digests, and each match is
verified against the full digest. Everything runs in the JVM, and only ids and URLs are shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize
from fundwright.operators.joins import lookup_join

RULE_SCHEMA = "verdict string, host string, path string"
BROADCAST_RULE_BYTES = 32 * 2**20

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RULE_OVERHEAD_BYTES = 96


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule` and `verdict` for every row of `pages`.

    The host runs from the first `://` in `url` to the next `/`, `?` or `#`, with A-Z lowercased.
    The path continues up to `?` or `#`. Both are empty if the URL is null or has no `://`.
    Duplicate rows and null ids are preserved, and other columns are ignored. Empty input returns
    no rows, and URLs are never truncated.

    Args:
        rules: `verdict` (`allow` or `block`), `host` and `path`. A rule matches its host and all
            subdomains when its path is a prefix of the URL's path; a null path matches any path.
            Precedence goes to the longest rule, then the longest host, then `block`. Rules without
            a host are ignored. Any other verdict, a `/` in the host or a non-empty path without a
            leading `/` raises `ValueError`.
        default: The verdict when no rule matches, in which case `rule` is null.
        prefix_bytes: The length of the join key, 1 to 7. It does not affect the result.
    """
    if default not in ("allow", "block") or not 1 <= prefix_bytes <= 7:
        raise ValueError("default must be allow or block, and prefix_bytes from 1 to 7")
    rule_index = materialize(_build_rule_index(rules, prefix_bytes))
    # Safe to collect: both sets hold lengths, so the longest rule bounds their size.
    stats = rule_index.selectExpr(
        "collect_set(labels) AS labels",
        "collect_set(path_length) AS path_lengths",
        f"coalesce(sum(octet_length(hit.rule) + {_RULE_OVERHEAD_BYTES}), 0) AS bytes",
        "count_if(hit.verdict IS NULL OR hit.verdict NOT IN ('allow', 'block')) AS invalid",
        # The host ends at the first slash. A rule split elsewhere would match other hosts.
        "min(hit.rule) FILTER (WHERE instr(hit.rule || '/', '/') != hit.host_length + 1) AS miscut",
    ).first()
    if stats.invalid:
        raise ValueError(
            f"{stats.invalid} rules have a verdict other than allow or block"
        )
    if stats.miscut:
        raise ValueError(
            f"The path of rule {stats.miscut!r} must start at its first slash"
        )

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_urls = pages.select(
        "page_id",
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    expressions = _url_lookup_expressions(stats.labels, stats.path_lengths)
    probes = (
        parsed_urls.select(
            "*", F.posexplode_outer(expressions).alias("place", "expression")
        )
        .withColumn("digest", _digest("expression"))
        .withColumn("prefix", _prefix("digest", prefix_bytes))
        .drop("expression")
    )
    # Aggregate to one row per prefix so that hash collisions do not fan out the join.
    rules_by_prefix = (
        rule_index.groupBy("prefix", "rule_digest")
        .agg(F.max("hit").alias("hit"))
        .groupBy("prefix")
        .agg(F.collect_list(F.struct("rule_digest", "hit")).alias("listed"))
    )
    if stats.bytes <= BROADCAST_RULE_BYTES:
        candidates = probes.join(F.broadcast(rules_by_prefix), "prefix", "left")
    else:
        candidates = lookup_join(probes, rules_by_prefix, ["prefix"], "left")
    return _select_best_rules(candidates, parsed_urls.columns, default)


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Index the rules by digest. The greatest `hit` struct has the highest precedence."""
    normalized = rules.filter("host != ''").select(
        "verdict",
        _lower_ascii("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    hashed = normalized.selectExpr(
        "size(split(host, '[.]')) AS labels",
        "length(path) AS path_length",
        """struct(length(host || path) AS length, length(host) AS host_length, verdict,
            host || path AS rule) AS hit""",
    ).withColumn("rule_digest", _digest("hit.rule"))
    return hashed.withColumn("prefix", _prefix("rule_digest", prefix_bytes))


def _url_lookup_expressions(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build every host suffix + path prefix combination, limited to sizes used by the rules."""
    suffixes = F.transform(
        F.lit(sorted(label_counts)).cast("array<int>"),
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )
    lengths = F.filter(
        F.lit(sorted(path_lengths)).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )
    return F.flatten(
        F.transform(
            F.array_distinct(suffixes),
            lambda suffix: F.transform(
                lengths, lambda n: F.concat(suffix, F.left("path", n))
            ),
        )
    )


def _select_best_rules(
    candidates: DataFrame, page_columns: list[str], default: str
) -> DataFrame:
    """Verify the full digests and select each page's best rule, preserving duplicate page rows."""
    verified = candidates.selectExpr(
        *page_columns,
        "coalesce(place, 0) = 0 AS is_first",
        "get(filter(listed, entry -> entry.rule_digest = digest), 0).hit AS hit",
    ).filter("is_first OR hit IS NOT NULL")
    best_matches = aggregate(
        verified, page_columns, hit="max(hit)", n="count_if(is_first)"
    )
    return best_matches.withColumn("copy", F.explode(F.sequence(F.lit(1), "n"))).select(
        *page_columns,
        "hit.rule",
        F.coalesce("hit.verdict", F.lit(default)).alias("verdict"),
    )


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(column: str) -> Column:
    return F.unhex(F.sha2(column, 256))


def _prefix(digest: str, num_bytes: int) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, num_bytes)), 16, 10).cast("long")
