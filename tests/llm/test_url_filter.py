import random

import pytest

from fundwright.llm import queries
from fundwright.llm.__main__ import main
from fundwright.llm.expected import load_statement
from fundwright.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.llm.corpus import run_sql
from tests.support import assert_tables_equal, make_df, in_order, rows

PAGES_SCHEMA = "page_id bigint, url string, host int, rule int, digest int"


def test_parses_and_classifies_edge_case_urls():
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("x://NET/", "net", "/", "net/", "block"),
        ("x://a.net", "a.net", "", None, "allow"),
        ("x://a.net?/en/", "a.net", "", None, "allow"),
        ("x://planet/", "planet", "/", None, "allow"),
        ("x://a.net:80/", "a.net:80", "/", None, "allow"),
        (
            "x://É.Example.NET/en/a#b",
            "É.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("x://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("x://example.net/en", "example.net", "/en", "net/", "block"),
        ("x://myexample.com/de/", "myexample.com", "/de/", None, "allow"),
        ("://.org/fr/\n://a.net/", ".org", "/fr/\n://a.net/", "org/fr/", "allow"),
        (
            f"x://{'a.' * 5000}net{'/' * 5000}",
            f"{'a.' * 5000}net",
            "/" * 5000,
            "net/",
            "block",
        ),
    ]
    records = [(n, *case) for n, case in enumerate(cases)]
    records += [records[7], (None, *cases[2]), (None, *cases[2])]
    pages_df = make_df(PAGES_SCHEMA, [row[:2] for row in records])
    rules_df = make_df(RULE_SCHEMA, queries.URL_RULES)
    assert rows(apply_url_rules(pages_df, rules_df)) == in_order(
        (n, *rest) for n, _, *rest in records
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_colliding_prefixes_and_tied_rules_match_brute_force(
    monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "fundwright.llm.url_filter.BROADCAST_RULE_BYTES", broadcast_bytes
    )
    rng = random.Random(1)

    def generate_url_parts(max_length):
        host = ".".join(rng.choices("abcd", k=rng.randint(1, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(max_length)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_url_parts(4)) for _ in range(400)
    ]
    url_parts = [generate_url_parts(6) for _ in range(600)]
    expected = []
    for n, (host, path) in enumerate(url_parts):
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matches, default=("block", None))
        expected.append((n, host, path, rule, verdict))
    pages_df = make_df(
        PAGES_SCHEMA,
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(url_parts)],
    )
    assert (
        rows(
            apply_url_rules(
                pages_df, make_df(RULE_SCHEMA, rules), "block", prefix_bytes=1
            )
        )
        == expected
    )


def test_handles_empty_inputs_and_null_or_invalid_rules():
    pages_df = make_df(PAGES_SCHEMA, [(1, "x://a.net")])
    rules_df = make_df(RULE_SCHEMA, [("block", "NET", None), ("allow", None, "/")])
    assert rows(apply_url_rules(make_df(PAGES_SCHEMA), rules_df)) == []
    assert rows(apply_url_rules(pages_df, make_df(RULE_SCHEMA)), "rule", "verdict") == [
        (None, "allow")
    ]
    assert rows(apply_url_rules(pages_df, rules_df), "rule", "verdict") == [
        ("net", "block")
    ]
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(pages_df, make_df(RULE_SCHEMA, [("deny", "net", "/")]))
    for host, path in ("a.n", "et"), ("a.net/b", "/c"):
        with pytest.raises(ValueError, match="first slash"):
            apply_url_rules(pages_df, make_df(RULE_SCHEMA, [("block", host, path)]))


def test_query_matches_reference_sql(spark, data_folder, tmp_path):
    expected = run_sql(data_folder, load_statement("url_verdicts"))
    assert_tables_equal(queries.url_verdicts(spark, data_folder), expected)
    main(
        [
            "url_verdicts",
            "--corpus",
            data_folder,
            "--output",
            str(tmp_path / "verdicts"),
        ]
    )
    assert_tables_equal(spark.read.parquet(str(tmp_path / "verdicts")), expected)
