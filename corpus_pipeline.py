"""Build a cleaned, deduplicated, mixed and tokenised training corpus from raw documents.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the dataset directory. Every stage but
the last returns the `documents` columns and passes through any extra columns, regardless of name.

Texts are never truncated, and empty input produces empty output. The first stage drops null and
empty texts; a null id, source or language is treated as a regular value. Duplicate rows pass
through the filters and are collapsed by near-deduplication. Ties are broken by the smallest id,
so the output is deterministic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hingeline.llm import queries
from hingeline.llm.bpe import encode_documents
from hingeline.llm.frames import materialize
from hingeline.llm.mixing import mix_documents
from hingeline.llm.quality_classifier import filter_by_quality
from hingeline.llm.quality_rules import clean_documents
from hingeline.llm.simhash import drop_near_duplicates


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop documents that are short, repetitive or lose too much text."""
    cleaned = clean_documents(docs, queries.SITE_COLUMNS["host"])
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on the dataset's labels."""
    labels = queries.read_corpus_table(spark, sf_dir, "labels")
    return filter_by_quality(docs, labels, **queries.SITE_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, **queries.SIMHASH_PARAMS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled copies keep their id."""
    return mix_documents(docs, queries.MIX_RECIPE)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed token ids, token count and round-trip digests for each row."""
    tokenizer_path = queries.get_tokenizer_path(queries.BPE_TOKENIZER)
    return queries.with_digests(
        encode_documents(docs, tokenizer_path, with_decoded=True)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
