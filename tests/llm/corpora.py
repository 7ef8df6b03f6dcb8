"""Small synthetic corpora and helpers for brute-force reference implementations."""

import random
from collections import Counter
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.llm.tables import DOCUMENTS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "two\twords\n",
    "no\u00a0break\u2003spaces\x1c\x85",
    "İstanbul ΟΔΟΣ Straße É é",
    "\ufeff😀 中文文本 \x00 \ufffe \U0010ffff",
]
# Column names that the operators use internally, plus some that need quoting.
COLLIDING_COLUMNS = (
    "KEY",
    "key_",
    "fact",
    "key_hash",
    "node",
    "size",
    "slice_no",
    "name",
    "a.b",
    "c`d",
)


def make_df(spark, rows, schema=DOCUMENTS):
    """Create a DataFrame with at most three partitions, padding short rows with nulls."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(3)


def documents(spark, texts):
    return make_df(spark, enumerate(texts))


def with_clashing_columns(rows):
    return rows.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def preserves_colliding_columns(rows) -> bool:
    return bool(rows) and all(
        row[name] == name for row in rows for name in COLLIDING_COLUMNS
    )


def row_multiset(rows, *columns) -> Counter:
    return Counter(tuple(row[column] for column in columns) for row in rows)


def random_words(seed, count) -> list[str]:
    """Generate random words long enough that collisions between seeds are unlikely."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(6, 9))) for _ in range(count)
    ]


def random_text(seed, count) -> str:
    return " ".join(random_words(seed, count))


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def has_no_python_udfs(rows) -> bool:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return not any(
        operator in plan for operator in ("EvalPython", "InPandas", "InArrow")
    )
