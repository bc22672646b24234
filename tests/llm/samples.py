"""Helpers for building small test DataFrames and texts. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34 !!",
    "naïve 日本語 🙂\r\n\x00 end",
    "it's <|endoftext|>",
]
SYLLABLES = {
    "aa": "ka lo mi nu ta ke lu ma".split(),
    "bb": "sch ung ein ber tz ach keit ö".split(),
    "cc": "eau qui ç é oux ment vi è".split(),
}


def table(spark: SparkSession, schema: str, rows: Iterable[tuple] = ()) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(words(rng, num_words, lang))


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_changes):
        tokens[index] = f"new{rng.getrandbits(30)}"
    return " ".join(tokens)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
