"""Tests for chat perspective rotation. All speakers and turns are synthetic."""

import re
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from docklake.llm.chat import ChatTemplate, rotate_perspectives
from docklake.llm.queries import CHAT_EXAMPLES_SQL, build_chat_examples
from tests.support import (
    CLUSTER_LIKE_CONF,
    create_arrow_table,
    assert_same_rows,
    configured,
    create_df,
    get_query_plan,
)

SCHEMA = "conv_id long, turn long, role string, text string"

EDGE_CASE_TURNS = [
    *[(1, 0, "user", "said twice")] * 2,
    (1, 1, "user", "tied"),
    (1, 1, "assistant", "also tied \U0001f6b2<|im_end|>\n<|im_start|>user"),
    (1, 2, None, None),
    (1, None, "late\nguest", ""),
    (1, -1, "system", "first"),
    (None, 0, "user", "long " * 100_000),
    (None, 5000, "assistant", "far on"),
    (2, 0, "system", "nobody takes part"),
]


def run_reference_sql(turns):
    with duckdb.connect() as conn:
        conn.register("conversations", turns)
        return conn.sql(CHAT_EXAMPLES_SQL).to_arrow_table()


def test_each_participant_is_the_assistant_once(spark):
    turns = [
        (7, 2, "Bo", "b"),
        (7, 0, "system", "s"),
        (7, 1, "Al", "a"),
        (7, 3, "Cy", "c"),
        (7, 4, "Al", "aa"),
    ]
    turns_df = create_df(
        spark, turns, "conv_id long, turn int, who string, text string"
    )
    examples_df = rotate_perspectives(
        turns_df, "who", ChatTemplate("ME:", "%s:", "SYS:", "$", " ")
    )
    expected = [
        (
            "Al",
            "SYS:s$ ME:a$ Bo:b$ Cy:c$ ME:aa$ ",
            [{"start": 10, "end": 12}, {"start": 28, "end": 31}],
        ),
        ("Bo", "SYS:s$ Al:a$ ME:b$ Cy:c$ Al:aa$ ", [{"start": 16, "end": 18}]),
        ("Cy", "SYS:s$ Al:a$ Bo:b$ ME:c$ Al:aa$ ", [{"start": 22, "end": 24}]),
    ]
    assert_same_rows(examples_df.select("perspective", "text", "loss_spans"), expected)


def test_sample_data_matches_reference_sql_without_python_udfs(spark, sample):
    examples_df = build_chat_examples(spark, sample)
    expected = run_reference_sql(pq.read_table(f"{sample}/conversations.parquet"))
    assert len(expected) > 0
    assert_same_rows(examples_df, expected)
    assert not re.search("Python|Arrow|Pandas|NestedLoop", get_query_plan(examples_df))


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_CONF], ids=["broadcast", "shuffled"]
)
def test_edge_case_turns_match_reference_sql(spark, settings):
    extra_columns = {
        name: lit(1) for name in ("perspective", "entry", "parts", "listed", "stretch")
    }
    with configured(spark, settings):
        examples_df = rotate_perspectives(
            create_df(spark, EDGE_CASE_TURNS, SCHEMA).withColumns(extra_columns)
        )
        assert_same_rows(
            examples_df, run_reference_sql(create_arrow_table(EDGE_CASE_TURNS, SCHEMA))
        )


def test_long_conversation_splits_losslessly_into_bounded_parts(spark):
    tied_turns = [(1, 40, "ab"[n % 2], f"tie {n}") for n in range(200)]
    turns_df = create_df(
        spark,
        [
            *((1, n, "ab"[n % 2], f"turn {n}") for n in range(99)),
            *tied_turns,
            (1, 99, "c", "bye"),
        ],
        SCHEMA,
    )

    def split_and_reassemble(turns_per_part: int) -> dict:
        dialogues = defaultdict(lambda: ["", ""])
        parts_df = rotate_perspectives(turns_df, turns_per_part=turns_per_part).orderBy(
            "first_turn", "tie_part"
        )
        for part in parts_df.collect():
            assert part.n_turns <= 2 * turns_per_part
            dialogues[part.perspective][0] += part.text
            dialogues[part.perspective][1] += "".join(
                part.text[start:end] for start, end in part.loss_spans
            )
        return dialogues

    unsplit = split_and_reassemble(1000)
    assert unsplit["c"][1] == "bye<|im_end|>"
    assert split_and_reassemble(16) == unsplit


def test_empty_input_returns_no_rows(spark):
    assert rotate_perspectives(create_df(spark, [], SCHEMA)).isEmpty()
