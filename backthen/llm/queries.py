"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

| Table | Columns |
| --- | --- |
| `documents` | `doc_id`, `text`, `lang`, `source`, `n_chars` |
| `labels` | `doc_id`, `quality` (0 or 1) for a subset of the documents |
| `pages` | `page_id`, `url`, `html` |
| `embeddings` | `vec_id`, `embedding` |
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, length, lit, sha1, sha2, size

from backthen.llm import (
    bpe,
    discriminant,
    extraction,
    jaccard,
    katz_scoring,
    neighbours,
    packing,
    rules,
    surrogates,
    web_archive,
)
from backthen.llm.runtime import assign_fold
from backthen.stores.scratch import materialize, scratch_path

QUALITY_THRESHOLD = 0.3
SEQUENCE_WORDS = 1024
LANGUAGE_MODEL_ORDER = 2
NEIGHBOURS = 20
QUERY_STRIDE = 20

# Spark config key for the PII surrogate secret. The default is public, so set it for real data.
SURROGATE_KEY_SETTING = "spark.backthen.surrogates.secret"
_DEMO_KEY = "demonstration"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    return jaccard.jaccard_join(read_table(spark, sf_dir, "documents"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both forms."""
    tokenizer = bpe.Tokenizer.named(spark, "byte_bpe_50k.tiktoken")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return tokenizer.decode(tokenizer.encode(docs)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign document pieces to sequences, separating same-source pieces and exact duplicates."""
    return packing.pack_documents(
        read_table(spark, sf_dir, "documents"), SEQUENCE_WORDS
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on an 80% split."""
    docs = read_table(spark, sf_dir, "documents")
    path = scratch_path(spark, "katz")
    model, scores_df = katz_scoring.fit_and_score(
        docs, path, LANGUAGE_MODEL_ORDER, ~_in_fold(1)
    )
    return scores_df.select(
        "doc_id",
        _in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main metrics, failed rules and result under the standard policy."""
    docs = read_table(spark, sf_dir, "documents")
    ledger = rules.write_ledger(docs, scratch_path(spark, "ledger"))
    return rules.apply_policy(ledger, rules.STANDARD).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~rules.BASE.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy",
    )


def surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates and count the replacements."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(
        docs, get_surrogate_key(spark), count="n_replaced"
    )


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to web archives and read back each record's type, payload size and digest."""
    pages = read_table(spark, sf_dir, "pages")
    archives = web_archive.write_archives(pages, scratch_path(spark, "archives"))
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records_df = web_archive.read_records(web_archive.read_index(archives)).withColumns(
        payload_columns
    )
    records_df = materialize(records_df.drop("payload", "date", "url"), "records")
    resolved_df = web_archive.resolve_revisits(records_df, list(payload_columns))
    return resolved_df.select("page_id", *payload_columns, "record_type", "refers_to")


# DuckDB reference query for the expected output of `archive_round_trip`.
ARCHIVE_ROUND_TRIP_SQL = """
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
    if(payload_bytes < 1000 OR page_id IS NOT DISTINCT FROM last_id, 'response', 'revisit')
        AS record_type,
    if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
        max(page_id) OVER (PARTITION BY payload) AS last_id
    FROM pages)"""


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with article markup."""
    pages = read_table(spark, sf_dir, "pages")
    extracted_df = extraction.extract_main_text(pages, extraction.fit_weights(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = neighbours.select_valid_vectors(read_table(spark, sf_dir, "embeddings"))
    queries = vectors.filter(col("id") % QUERY_STRIDE == 0)
    return neighbours.nearest_neighbours(queries, vectors, NEIGHBOURS)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    features_df = discriminant.measure_documents(read_table(spark, sf_dir, "documents"))
    score = fit_quality_model(spark, sf_dir, features_df).score(col("measured"))
    scores_df = features_df.select(
        "doc_id", _in_fold(0).alias("held_out"), score.alias("score")
    )
    return scores_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def fit_quality_model(
    spark: SparkSession, sf_dir: str, features_df: DataFrame
) -> discriminant.DiscriminantModel:
    """Fit the quality classifier on document features, excluding labels in the held-out fold."""
    labels = read_table(spark, sf_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    return discriminant.fit_discriminant(features_df, labels.filter(~_in_fold(0)))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the surrogate secret from the session config, defaulting to the public demo key."""
    return spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY)


def _in_fold(fold: int) -> Column:
    return assign_fold("doc_id").eqNullSafe(fold)
