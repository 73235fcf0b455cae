"""Tests for language identification, including accuracy on held-out documents."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from docklake.llm.language import (
    DIMENSIONS,
    UNDETERMINED,
    identify_language,
    train_language_model,
)
from docklake.llm.queries import predict_document_languages
from docklake.llm.texts import mix_hash64
from tests.llm.corpus import (
    create_documents_df,
    with_doc_ids,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import create_df, collect_sorted_rows

SCHEMA = "lang string, text string"
SYLLABLES = {"aa": "ta re lo mi an", "bb": "ши ко да ве ну"}
TRAINING_ROWS = [
    (lang, generate_text(Random(seed), 80, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(5)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "no language"), ("cc", None), ("dd", "123")]
    return train_language_model(
        create_df(spark, TRAINING_ROWS + invalid_rows, SCHEMA).repartition(3)
    )


def reference_profile(text: str) -> np.ndarray:
    """Build a unit-norm profile by binding and bundling bipolar hypervectors one trigram at a time."""

    def encode_letter(character: str, shift: int) -> np.ndarray:
        code_point = np.uint64(0 if character == " " else ord(character))
        bits = np.unpackbits(
            mix_hash64(
                code_point << 32 | np.arange(DIMENSIONS // 64, dtype=np.uint64)
            ).view(np.uint8)
        )
        return np.roll(1 - 2.0 * bits, 64 * shift)

    letters = (
        " "
        + "".join(
            character if character.isalpha() else " " for character in text.lower()
        )
        + " "
    )
    counts = Counter(
        trigram
        for trigram in zip(letters, letters[1:], letters[2:])
        if trigram[1] != " "
    )
    profile = sum(
        round(n**0.5) * encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
        for (a, b, c), n in counts.items()
    )
    return profile / np.linalg.norm(profile)


def test_score_matches_cosine_similarity_of_reference_profiles(spark, model):
    text = "Tare, lomi tare an!"
    prototype = reference_profile(
        " ".join(text for lang, text in TRAINING_ROWS if lang == "aa")
    )
    prediction = identify_language(
        create_documents_df(spark, with_doc_ids([text])), model
    ).first()
    assert model.languages == ["aa", "bb"]
    assert (prediction.lang_pred, prediction.score) == (
        "aa",
        pytest.approx(reference_profile(text) @ prototype),
    )


def test_predicts_language_of_held_out_documents(spark, sample):
    labels = dict(read_table_rows(sample, "documents", "doc_id", "lang"))
    rows = collect_sorted_rows(predict_document_languages(spark, sample))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [labels[doc_id] == lang for doc_id, held_out, lang, _ in rows if held_out]
        )
        >= 0.98
    )


def test_long_text_is_not_truncated(spark, model):
    text = generate_text(Random(1), 2_000, SYLLABLES["aa"]) + generate_text(
        Random(2), 50_000, SYLLABLES["bb"]
    )
    assert (
        identify_language(create_documents_df(spark, with_doc_ids([text])), model)
        .first()
        .lang_pred
        == "bb"
    )


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    predictions = identify_language(
        create_documents_df(spark, edge_case_rows(), ["score", "lang"]), model
    ).collect()
    assert len(predictions) == len(edge_case_rows())
    for row in predictions:
        assert (row.lang_pred == UNDETERMINED) == (
            not any(map(str.isalpha, row.text or ""))
        )
        assert 0 <= row.score <= (row.lang_pred != UNDETERMINED)


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        create_df(spark, [("zz", "same words"), ("mm", "same words")], SCHEMA)
    )
    assert (
        identify_language(
            create_documents_df(spark, with_doc_ids(["same"])), tied_model
        )
        .first()
        .lang_pred
        == "mm"
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_language(create_documents_df(spark, []), model).isEmpty()
    empty_model = train_language_model(create_df(spark, [], SCHEMA))
    assert collect_sorted_rows(
        identify_language(
            create_documents_df(spark, with_doc_ids(["word"])), empty_model
        )
    ) == [(0, "word", UNDETERMINED, 0)]
