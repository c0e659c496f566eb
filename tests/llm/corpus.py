"""Small synthetic corpora and helpers for testing the corpus operators."""

import random

import duckdb
from pyspark.sql.functions import lit

from tests.support import create_df
from tillhouse.statements import load_statement

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "é",
    "vor",
    "an",
    "pe",
    "zu",
    "ß",
    "qui",
    "no",
]


def generate_text(num_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "Two  WORDS\n"),
    (
        6,
        "  ÄÖ İx a\u0301 \u0301b 😀😀 \u00a0 x\u2028y ▁ z▁ \x00 \x1c ΟΔΟΣ it's 12.5 <|endoftext|>a ",
    ),
    (7, generate_text(30_000, 7)),
    (8, "x" * 20_000),
    (9, generate_text(80, 9)),
    (9, generate_text(80, 9)),
    (9, generate_text(80, 10)),
    (None, generate_text(80, 11)),
    (-3, generate_text(80, 12)),
]


def create_documents_df(spark, rows):
    """Create a DataFrame from `(doc_id, text[, lang[, source]])` tuples, filling omitted fields with null."""
    return create_df(spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    """Add extra columns whose names collide with those the operators use internally."""
    names = [
        "document",
        "row",
        "fingerprint",
        "count",
        "line",
        "dropped",
        "key",
        "n_words",
        "kept",
        "score",
        "a.b",
    ]
    return df.withColumns({name: lit("extra") for name in names})


def collect_records(df):
    return df.toArrow().to_pylist()


def run_reference_sql(data_dir, table, query_name):
    """Run a query's reference SQL in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(load_statement(query_name)).to_arrow_table()
