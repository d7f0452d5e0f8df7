"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import sample_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r ",
    "one",
    "Two WORDS",
    "É ü\u00a0ß 😀 \u2003中文\x0bend",
    "a\n\na\r\n a \na",
    "x " * 3000,
]


def table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema))


def sample_rows(table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{sample_dir('sf0.01')}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def words(seed: object, count: int) -> list[str]:
    """Generate random pseudo-words that rarely repeat."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3))
        for _ in range(count)
    ]


def generate_clean_text(
    seed: object, n_lines: int = 1, words_per_line: int = 40
) -> str:
    """Generate synthetic text that resembles clean English."""
    rng = random.Random(str(seed))
    word_iter = iter(words(seed, n_lines * words_per_line))

    def generate_line() -> str:
        tokens = (
            next(word_iter) if i % 3 else rng.choice(["the", "of", "and", "to"])
            for i in range(words_per_line)
        )
        return " ".join(tokens).capitalize() + "."

    return "\n".join(generate_line() for _ in range(n_lines))
