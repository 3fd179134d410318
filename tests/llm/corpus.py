"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key row size hash score spans block node number position entry times a.b".split()
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def generate_text(seed: int, count: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(count))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with internal names."""
    return with_conflicting_columns(spark.createDataFrame(rows, schema).repartition(3))


def read_sample_rows(sample_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "one"),
    (6, "É é nbsp  wide \x1cfile \x00 😀"),
    (7, generate_text(1, 40)),
    (7, generate_text(1, 40)),
    (7, generate_text(2, 40)),
    (None, generate_text(1, 40)),
    (None, None),
    (-8, generate_text(2, 30) + "\n\n" + generate_text(3, 30)),
    (2**62, generate_text(3, 30)),
    (9, "again " * 300),
    (10, "again " * 20),
    (11, generate_text(4, 60_000)),
    (12, generate_text(4, 59_000) + " " + "x" * 100_000),
]
