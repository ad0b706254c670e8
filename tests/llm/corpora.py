"""Builders for small test corpora. All text is synthetic."""

import os
import random

import duckdb
from pyspark.sql import functions as F

from tests.rows import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()

# Names that the operators use for their intermediate and output columns.
_CONFLICTING_COLUMNS = """
    doc words lines tokens count kept host path hash kind value label leader rejected _rejected deletion rewrite
    text_hash stratum good part speaker template pivot quality listed_id token_ids component_id
""".split()


def prose(seed, words=40):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)
    )


def junk(seed, words=40):
    """Generate low-quality text by adding either hash signs or uppercase and exclamation marks to random words."""
    text = prose(seed, words)
    return text.replace(" ", "### ") if seed % 2 else text.upper().replace(" ", "!! ")


def documents(spark, rows):
    """Build a documents DataFrame from (id, text, ...) tuples or from strings, which get their index as id."""
    return make_df(
        spark,
        [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in _CONFLICTING_COLUMNS})


def collect_by_id(df, name="doc_id"):
    return {row[name]: row for row in df.collect()}


def run_corpus_sql(corpus_dir, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(os.path.join(corpus_dir, "documents.parquet")).create_view(
            "documents"
        )
        return conn.sql(sql).to_arrow_table()
