"""Corpus operators with production settings, exposed as functions of (spark, data_dir).

A dataset contains the Parquet tables `documents`, `labels`, `pages` and `embeddings`. Documents
have no URL, so `source` is used as the host and `lang` as the path.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, lpad, octet_length, sha2, size

from hingeline.llm.bpe import TOKEN_ID, encode_documents
from hingeline.llm.embedding_dedup import embedding_components
from hingeline.llm.mixing import round_robin_weights, plan_mix
from hingeline.llm.quality_classifier import classify_quality
from hingeline.llm.quality_rules import evaluate_quality_rules
from hingeline.llm.sharding import assign_shards, link_exact_duplicates
from hingeline.llm.simhash import simhash_components
from hingeline.llm.token_counts import count_tokens
from hingeline.llm.url_filter import ALLOW, BLOCK, evaluate_url_rules
from hingeline.runtime import create_local_df
from hingeline.sources.catalog import table_path

BPE_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
MIX_RECIPE = round_robin_weights([1, 2, 3])
SITE_COLUMNS = {"host": "source", "path": "lang"}
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 3}
N_SHARDS = 40
URL_RULES = [
    {"verdict": BLOCK, "host": "net", "path": "/"},
    {"verdict": ALLOW, "host": "example.net", "path": "/en/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/de/"},
    {"verdict": ALLOW, "host": "org", "path": "/fr/"},
]


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named table from the dataset in `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with sources weighted 1, 2, 3, 1, ... in name order."""
    plan = plan_mix(read_corpus_table(spark, data_dir), MIX_RECIPE)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, source and language."""
    documents = read_corpus_table(spark, data_dir)
    return count_tokens(
        documents, get_tokenizer_path(PIECE_MODEL), ("doc_id", "source", "lang")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether `URL_RULES` allow or block each page. Unmatched pages are allowed."""
    rules = create_local_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return evaluate_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict the probability that each document is good."""
    labels = read_corpus_table(spark, data_dir, "labels")
    scores = classify_quality(
        read_corpus_table(spark, data_dir), labels, **SITE_COLUMNS
    )
    return scores.select(
        "doc_id", "score", "kept", "text_score", "host_prior", "path_prior"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir)
    encoded = encode_documents(
        documents, get_tokenizer_path(BPE_TOKENIZER), with_decoded=True
    )
    return with_digests(encoded).drop("ids")


def with_digests(encoded: DataFrame) -> DataFrame:
    """Return each document's `n_tokens`, `ids`, and SHA-256 digests of `ids` and `decoded`."""
    return encoded.select(
        "doc_id",
        (octet_length("ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate component."""
    components = simhash_components(
        read_corpus_table(spark, data_dir), **SIMHASH_PARAMS
    )
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint.alias("fingerprint"), "component_id", "kept"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate component at cosine similarity >= 0.9."""
    return embedding_components(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, co-locating exact duplicates.

    `law` names the metric the shards are balanced on. Assignments are not derived from a key, so
    `grown_shard`, the shard a document would move to if another shard were added, is null.
    """
    documents = read_corpus_table(spark, data_dir)
    return assign_shards(documents, link_exact_duplicates(documents), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the rules after boilerplate removal."""
    return evaluate_quality_rules(
        read_corpus_table(spark, data_dir), SITE_COLUMNS["host"]
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_words_left",
    )
