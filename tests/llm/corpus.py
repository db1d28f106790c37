"""Synthetic test documents covering typical inputs and edge cases."""

import random

import duckdb

from fundwright.operators.intermediate import materialize
from tests.support import make_df

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "hash",
    "row",
    "key",
    "token",
    "pattern",
    "id",
    "spans",
    "label",
)
DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string, " + ", ".join(
    f"{c} int" for c in CONFLICTING_COLUMNS
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "Ünï çödé\u00a0漢字 🙂",
    "a" * 70_000,
]

_SYLLABLES = "ba co de fi gu ha je ki lo mu na pe ri so tu va".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    sentences = (
        " ".join(words(rng, rng.randint(4, 14))).capitalize()
        for _ in range(num_sentences)
    )
    return "".join(
        f"{sentence}.{rng.choice('   ' + chr(10))}" for sentence in sentences
    )


def documents(records):
    """Build a DataFrame from (id, text[, source]) records, adding the conflicting columns."""
    return make_df(
        DOCUMENTS_SCHEMA,
        [
            (*[*record, "web"][:3], *range(len(CONFLICTING_COLUMNS)))
            for record in records
        ],
    )


def with_edge_case_columns(df):
    """Add columns with unhashable types or names that need quoting, and materialize to files."""
    edge_case_df = df.selectExpr(
        "*",
        "map('crawl', 1) AS headers",
        "parse_json('[1]') AS details",
        "1 AS `meta.url`",
        "2 AS `back``tick`",
        "3 AS _salt",
        "4 AS _lookup_doc_id",
        "5 AS _metadata",
        "struct(6 AS row) AS document",
    )
    return materialize(edge_case_df)


def run_sql(folder: str, statement: str):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "embeddings", "pages", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()
