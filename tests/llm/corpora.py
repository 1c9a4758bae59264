"""Small test corpora. All words and texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa

from clientela.llm import sql

LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)
SYLLABLES = "ba de ki lo mu na pe ri so tu vé zü".split()
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ["", *SYLLABLES]]
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "text_key words length score kept slice shard node label ids position count".split()
)


def generate_text(seed, word_count):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=word_count))


def replace_words(text, *positions):
    """Replace the words at the given positions with new placeholder words."""
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split())
    )


# Nulls, blanks, duplicate rows and IDs, extreme IDs, special characters and very long texts.
EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\v\f"),
    (None, generate_text("no id", 30)),
    (None, None),
    (9003, generate_text("no id", 30)),
    (9004, generate_text("twice", 30)),
    (9004, generate_text("twice", 30)),
    (9004, generate_text("same id", 30)),
    (-(2**63), generate_text("lowest", 20)),
    (2**62, generate_text("lowest", 20)),
    (9005, "ÉCOLE\N{NO-BREAK SPACE}İstanbul 東京 🙂 \x00 a\x1cb \N{KELVIN SIGN}"),
    (9006, "x" * 50_000),
    (9007, generate_text("long", 30_000)),
    (9008, "again " * 500),
]


def table(rows, key="doc_id", value="text"):
    ids, values = zip(*rows) if rows else ((), ())
    value_type = pa.string() if value == "text" else pa.int32()
    return pa.table(
        {key: pa.array(ids, pa.int64()), value: pa.array(values, value_type)}
    )


def documents(spark, rows):
    """Build a multi-partition DataFrame of (doc_id, text) rows with extra conflicting columns."""
    docs = table(rows)
    for name in CONFLICTING_COLUMN_NAMES:
        docs = docs.append_column(name, pa.repeat("extra", len(rows)))
    return spark.createDataFrame(docs).repartition(3)


def labels(spark, rows):
    return spark.createDataFrame(table(rows, value="label"))


def split_normalized_words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").translate(LOWER_CASE))


def split_on_whitespace(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def run_reference_sql(name, **tables):
    """Run a query's reference SQL in DuckDB over Arrow tables and return the rows."""
    connection = duckdb.connect()
    for table_name, arrow_table in tables.items():
        connection.register(table_name, arrow_table)
    return connection.sql(sql.get_statement(name)).fetchall()
