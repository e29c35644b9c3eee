"""Small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "id label key size count score kept digest origin plan weight epoch keep_id host target row _tag a.b".split()


def generate_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    """Generate random words with a skewed distribution: a few are frequent and most are rare."""
    return [
        "".join(rng.choices(alphabet, k=rng.choice([1, 2, 2, 4, 5, 7])))
        for _ in range(n_words)
    ]


LONG_TEXT = " ".join(generate_words(random.Random(0), 300_000))
# Covers nulls, empty and very long texts, a duplicate row and an id shared by two texts.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r"),
    (-4, LONG_TEXT),
    (-5, "Twice the very same row"),
    (-5, "Twice the very same row"),
    (-6, "one id"),
    (-6, "É\u00a0two \U0001f331 texts\x00\x1c"),
    (None, "no id at all"),
]


def documents(
    spark: SparkSession, rows: list[tuple], columns: str = "doc_id text"
) -> DataFrame:
    """Build a three-partition DataFrame with an id column, string columns and ``CONFLICTING_COLUMNS``."""
    id_column, *string_columns = columns.split()
    schema = pa.schema(
        {id_column: pa.int64()} | dict.fromkeys(string_columns, pa.string())
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("own")))
    )


def read_sample_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample Parquet table as row tuples."""
    return list(
        zip(
            *pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
