"""Test that token counting, encoding and decoding exactly match the tokenizers library run on full texts."""

import hashlib
import json
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docklake.llm.bpe import decode_documents, encode_documents
from docklake.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    count_document_tokens,
    compute_round_trip_digests,
)
from docklake.llm.token_counts import count_tokens
from docklake.llm.tokenizer import BroadcastTokenizer, concatenate_ids, tokenizer_path
from tests.llm.corpus import (
    create_documents_df,
    with_doc_ids,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    configured,
    create_df,
    get_query_plan,
)

FRAGMENTS = [
    *" \n\t\r.,!'<|sA1é\u0301\u00a0\u0085\u2003\u3000\x1c—",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def file(request) -> str:
    return tokenizer_path(request.param)


def reference_token_ids(tokenizer_file: str, rows: list[tuple]) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch_fast(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_word_splitting_preserves_token_ids_with_small_cache(spark, file):
    tokenizer = BroadcastTokenizer(spark, file)
    cache = tokenizer.worker_cache(16)

    @settings(max_examples=400, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20).map(
                "".join
            ),
            min_size=1,
        )
    )
    def check(texts: list[str]) -> None:
        words = tokenizer.split(pa.array(texts))
        actual_ids = concatenate_ids(
            cache.ids(words.distinct), words.codes, words.offsets
        )
        assert actual_ids.to_pylist() == [
            tokenizer.library.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert len(cache) <= 16

    check()


def test_rejects_unsupported_pre_tokenizer(spark, tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="word by word"):
        BroadcastTokenizer(spark, str(tmp_path / "other.json"))


@pytest.mark.parametrize("tier_words", [0, 300])
def test_token_counts_are_independent_of_cache_tier(spark, file, tier_words):
    rows = edge_case_rows()
    counts_df = count_tokens(
        create_documents_df(spark, rows, ["n_tokens"]),
        file,
        table_words=tier_words,
        cached_words=tier_words,
    )
    assert_same_rows(
        counts_df,
        [(*row, len(ids)) for row, ids in zip(rows, reference_token_ids(file, rows))],
    )


def test_counts_sample_data_tokens_without_shuffle(spark, sample):
    rows = read_table_rows(sample, "documents", "doc_id", "text")
    counts_df = count_document_tokens(spark, sample)
    expected_counts = map(
        len, reference_token_ids(tokenizer_path(BYTE_TOKENIZER), rows)
    )
    assert_same_rows(
        counts_df,
        [
            (doc_id, len(text.encode()), n, n > 512)
            for (doc_id, text), n in zip(rows, expected_counts)
        ],
    )
    assert "Exchange" not in get_query_plan(counts_df)


@pytest.mark.parametrize("broadcast_words", [0, 50])
def test_encodes_and_decodes_edge_cases_across_batches(spark, file, broadcast_words):
    rows = edge_case_rows() + with_doc_ids(
        generate_text(Random(seed), 40) for seed in range(30)
    )
    expected_ids = reference_token_ids(file, rows)
    reference_tokenizer = Tokenizer.from_file(file)
    with configured(
        spark,
        CLUSTER_LIKE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "997"},
    ):
        encoded_df = encode_documents(
            create_documents_df(spark, rows, ["ids", "key", "word", "position"]),
            file,
            broadcast_words,
        )
        decoded_df = decode_documents(encoded_df.withColumn("id", encoded_df.ids), file)
        expected = [
            (row[0], ids, reference_tokenizer.decode(ids, skip_special_tokens=False))
            for row, ids in zip(rows, expected_ids)
        ]
        assert_same_rows(decoded_df, expected)
    if file.endswith(BYTE_TOKENIZER):
        assert [text for _, _, text in expected] == [text or "" for _, text in rows]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, file):
    rng = Random(1)
    reference_tokenizer = Tokenizer.from_file(file)
    id_arrays = [
        None,
        [],
        [None, 10**6],
        *(
            [rng.randrange(upper_bound) for _ in range(50)]
            for upper_bound in (256, 60_000)
        ),
    ]
    texts = [
        reference_tokenizer.decode(
            [token_id for token_id in ids or [] if token_id is not None],
            skip_special_tokens=False,
        )
        for ids in id_arrays
    ]
    encoded_df = create_df(spark, with_doc_ids(id_arrays), "piece int, ids array<int>")
    assert_same_rows(decode_documents(encoded_df, file), with_doc_ids(texts))


def test_sample_data_round_trip_digests_match_reference(spark, sample):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = read_table_rows(sample, "documents", "doc_id", "text")
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    expected_ids = reference_token_ids(tokenizer_file, rows)
    decoded = Tokenizer.from_file(tokenizer_file).decode_batch(
        expected_ids, skip_special_tokens=False
    )
    expected = [
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(text))
        for (doc_id, _), ids, text in zip(rows, expected_ids, decoded)
    ]
    assert_same_rows(compute_round_trip_digests(spark, sample), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_handles_empty_input_and_null_text(spark, rows):
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    assert_same_rows(
        count_tokens(create_documents_df(spark, rows), tokenizer_file),
        [(1, None, 0)] * len(rows),
    )
    assert_same_rows(
        decode_documents(
            encode_documents(create_documents_df(spark, rows), tokenizer_file),
            tokenizer_file,
        ),
        [(1, "")] * len(rows),
    )
