"""Helpers for building small test corpora. All texts are synthetic, and the edge cases are deliberately malformed."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        " \t\x0b\x0c\r",
        "a",
        "A b",
        "one two three",
        "1234 56",
        "?!",
        "\x00 \x1c x",
    ),
    "It's  Bob'S dog,they've said...\n\n\nOK?\r\n",
    "no\u00a0break \u2003em\u0085next \u3000wide \u2028line",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße ǅ J\u030c e\u0301 \u0301",
    "自転車を借りました。 \U0001f6b2\U0001f6b2 مرحبا",
    "before\n\n<|endoftext|>  <|startoftext|>after <|ENDOFTEXT|> <|endoftext",
    "x y z x y z\nx y z\nx y z\n \n \n# $ % & * | < >",
    "z" * 3000,
]


def generate_text(
    rng: Random, num_words: int, syllables: str = "ta re lo mi an es un ko ver st"
) -> str:
    """Generate sentences of random pseudo-words, about a third of which have a single syllable."""
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.choice([1, 3, 4])))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def with_doc_ids(texts: Iterable[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a very long text, a duplicate row, a duplicate ID and two null IDs."""
    rows = with_doc_ids([*EDGE_CASE_TEXTS, generate_text(Random(0), 60_000)])
    return [
        *rows,
        rows[7],
        (7, "another text"),
        (None, "no id here"),
        (None, "nor here, friend"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, adding ``extra_columns`` to test for column name collisions."""
    return create_df(spark, rows, "doc_id long, text string").withColumns(
        {name: lit("extra") for name in extra_columns}
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))
