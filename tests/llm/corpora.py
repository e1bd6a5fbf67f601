"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "ka": "ka ki ku ke ko na ni nu ma mi mo ra ri ru ta to".split(),
    "sch": "sch ei ung ver ach keit st pf ü ß ber lich en ge".split(),
    "ru": "по ра ст но ов ли ка ни ет пр то ос".split(),
    "el": "κα το πο με τα ου ει να ση".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "12345 ... 678",
    "no\xa0break space\x85here\x1c \0 end\n\n",
    "ÉCOLE école İstanbul ΟΔΟΣ 中文 😀 é",
    "line\nline\n\n \n \nline\r\nline",
    "a <|endoftext|> b's  c'LL # * $ % & | < >",
]


def generate_text(seed: int, num_words: int = 60, lang: str = "ka") -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def table(spark, rows, schema: str = DOCUMENTS_SCHEMA, partitions: int = 3):
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def make_edge_case_rows(long_text_words: int = 200_000) -> list[tuple]:
    """Return rows covering nulls in each column, unusual and long texts, and duplicate texts, rows and IDs."""
    regular_rows = [
        (100 + i, generate_text(i), "ka", f"host{i % 3}") for i in range(12)
    ]
    edge_case_rows = [(i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    extra_rows = [
        (None, generate_text(50)),
        (-(2**63), generate_text(51)),
        (2**62, generate_text(0)),
        (101, generate_text(52)),
    ]
    extra_rows.append((77, generate_text(53, long_text_words)))
    return [
        *regular_rows,
        regular_rows[2],
        *edge_case_rows,
        *[(*row, "ka", "host0") for row in extra_rows],
    ]


def add_conflicting_columns(df, column_names: str):
    """Add dummy columns whose names collide with the columns an operator uses."""
    return df.withColumns(
        dict.fromkeys([*column_names.split(), "key", "row", "a.b"], F.lit("clash"))
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
