"""Predefined queries over a corpus directory. Each takes ``(spark, corpus_dir)`` and returns a DataFrame.

A corpus directory contains ``documents``, ``labels``, ``pages`` and ``conversations`` as ``<name>.parquet``. Tokenizer
files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from docklake.llm.bpe import decode_documents, encode_documents
from docklake.llm.chat import rotate_perspectives
from docklake.llm.language import identify_language, train_language_model
from docklake.llm.packing import chunk_documents, pack_chunks
from docklake.llm.quality import score_quality
from docklake.llm.simhash import find_near_duplicate_groups
from docklake.llm.token_counts import count_tokens
from docklake.llm.tokenizer import tokenizer_path
from docklake.llm.toxicity import (
    ClassifierChain,
    score_toxicity,
    train_classifier_chain,
)
from docklake.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from docklake.session import apply_defaults

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
TOKEN_LIMIT = 512
TOXIC_THRESHOLD = 0.5

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
"""For jobs that run more Python workers than executor cores. Each worker holds several copies of an Arrow batch."""

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# DuckDB SQL equivalent of `build_chat_examples`, valid when tied turns do not push a segment over its size limit.
CHAT_EXAMPLES_SQL = r"""
WITH turns AS (
    SELECT DISTINCT conv_id, turn, floor(turn / 1024) AS stretch, role, coalesce(text, '') AS text FROM conversations
), participants AS (
    SELECT DISTINCT conv_id, role AS perspective FROM turns WHERE role <> 'system'
), messages AS (
    SELECT turns.conv_id, perspective, stretch, turn, role = perspective AS own, text || '<|im_end|>' AS body,
        md5(concat_ws(chr(10), role, text)) AS digest,
        '<|im_start|>' || CASE WHEN own THEN 'assistant' WHEN role = 'system' THEN 'system'
            ELSE 'user name=' || coalesce(regexp_replace(role, '\s', '_', 'g'), 'unknown') END
        || chr(10) || body || chr(10) AS written
    FROM turns JOIN participants ON turns.conv_id IS NOT DISTINCT FROM participants.conv_id
), placed AS (
    SELECT *, (sum(length(written)) OVER so_far)::BIGINT - 1 AS body_end FROM messages
    WINDOW so_far AS (PARTITION BY conv_id, perspective, stretch ORDER BY turn, digest)
)
SELECT conv_id, perspective, min(turn) AS first_turn, 0::BIGINT AS tie_part, count(*) AS n_turns,
    string_agg(written, '' ORDER BY body_end) AS text,
    coalesce(list({'start': body_end - length(body), 'end': body_end} ORDER BY body_end) FILTER (own), []) AS loss_spans
FROM placed GROUP BY conv_id, perspective, stretch
"""


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def predict_document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on a 75% split."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents_df = read_table(spark, corpus_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = train_language_model(documents_df.filter(~col("held_out")))
    return identify_language(documents_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def classify_page_urls(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a classifier trained on the rule-matched URLs."""
    return classify_urls(
        read_table(spark, corpus_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def build_chat_examples(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Render each conversation as ChatML with loss spans, once with each participant as the assistant."""
    return rotate_perspectives(read_table(spark, corpus_dir, "conversations"))


def score_document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the text statistics, filter results and quality probability for each document."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = score_quality(read_table(spark, corpus_dir, "documents"))
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def build_packing_manifest(documents_df: DataFrame) -> DataFrame:
    """Return the packed position of each document chunk, replacing its token ids with a checksum."""
    chunks_df = chunk_documents(
        documents_df, tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return pack_chunks(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def pack_document_chunks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return the manifest."""
    return build_packing_manifest(read_table(spark, corpus_dir, "documents"))


def train_toxicity_chain(spark: SparkSession, corpus_dir: str) -> ClassifierChain:
    """Train a classifier chain on two labels: ``spam`` (low quality), then ``toxic``."""
    labels_df = read_table(spark, corpus_dir, "labels").select(
        "doc_id", (col("quality") == 0).alias("spam"), "toxic"
    )
    return train_classifier_chain(
        read_table(spark, corpus_dir, "documents"), labels_df, ("spam", "toxic")
    )


def classify_document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return a toxicity flag and the classifier chain's probabilities for each document."""
    scored_df = score_toxicity(
        read_table(spark, corpus_dir, "documents"),
        train_toxicity_chain(spark, corpus_dir),
    )
    is_toxic = col("toxic_probability") > TOXIC_THRESHOLD
    return scored_df.select(
        "doc_id", is_toxic.alias("toxic"), "toxic_probability", "spam_probability"
    )


def count_document_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed `TOKEN_LIMIT`."""
    return count_tokens(
        read_table(spark, corpus_dir, "documents"), tokenizer_path(BYTE_TOKENIZER)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def compute_round_trip_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of the token ids and the decoded text."""
    apply_defaults(spark, SMALL_BATCH_CONF)
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    encoded_df = encode_documents(
        read_table(spark, corpus_dir, "documents"), tokenizer_file
    ).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(concat_ws(" ", col("ids").cast("array<string>")), 256),
        }
    )
    return (
        decode_documents(encoded_df, tokenizer_file)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def compute_simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near-duplicates."""
    groups_df = find_near_duplicate_groups(read_table(spark, corpus_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
