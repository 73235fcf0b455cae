"""End-to-end tests for the corpus pipeline, using a synthetic corpus with a case for each stage."""

from random import Random

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import generate_text
from tests.support import create_arrow_table, assert_same_rows


def write_corpus(data_dir, texts: dict, toxicity_labels: dict) -> str:
    """Write documents and labels. Each document is duplicated, with a null lang and columns that collide with internal names."""
    rows = [(doc_id, text, None, "extra", 1, 2) for doc_id, text in texts.items()] * 2
    schema = "doc_id long, text string, lang string, kept string, fingerprint int, length int"
    pq.write_table(create_arrow_table(rows, schema), data_dir / "documents.parquet")
    labels = [(doc_id, 1, label) for doc_id, label in toxicity_labels.items()]
    pq.write_table(
        create_arrow_table(labels, "doc_id long, quality int, toxic int"),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_applies_every_stage_and_packs_only_clean_documents(spark, tmp_path):
    rng = Random(0)
    clean = {doc_id: generate_text(rng, 100) for doc_id in range(80)} | {
        80: generate_text(rng, 5000),
        None: generate_text(rng, 99),
    }
    toxic = {doc_id: f"{generate_text(rng, 100)} Zwug." for doc_id in range(100, 120)}
    low_quality = {
        200: None,
        201: "too short",
        202: "again and again " * 50,
        203: generate_text(rng, 100).replace(" ", "### "),
    }
    duplicates = {300: clean[0], 301: f"{clean[80]} Bye."}
    labels = dict.fromkeys(range(60), 0) | dict.fromkeys(range(100, 115), 1)
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, clean | toxic | low_quality | duplicates, labels)
    )
    assert_same_rows(packed_df.filter("piece = 0").select("doc_id"), zip(clean))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {}, {})).isEmpty()
