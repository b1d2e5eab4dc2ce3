"""Near-duplicate document detection using SimHash (Charikar, 2002) over word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull, when
from xxhash import xxh64_intdigest

from hingeline.llm.components import with_component_ids
from hingeline.llm.frames import salted_join, materialize
from hingeline.llm.hamming import to_bit_matrix, find_hamming_links
from hingeline.llm.text import DOCUMENT_KEY, text_hash, text_or_empty, join_documents

# Matches the seed of Spark's `xxhash64`, so shingle hashes can be reproduced in SQL.
SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash fingerprint of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes, including duplicates.
    Only ASCII letters are lowercased. A text shorter than `shingle_words` is treated as a single
    shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    majority = to_bit_matrix(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int.from_bytes(
        np.packbits(majority, bitorder="little"), "little", signed=True
    )


def simhash_components(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicates, returning `fingerprint`, `component_id` and `kept` per document.

    Documents are linked when their fingerprints differ in at most `max_distance` bits. Each
    connected component is identified by its smallest document id, and that document is kept.
    Fingerprints are deduplicated before the search. Texts with no words link to each other.
    A row with a null id is never linked: it has a null component id and is kept. Sharing an id
    does not link two rows.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints = materialize(
        documents.select(
            "doc_id",
            text_hash(),
            simhash_udf(text_or_empty().cast("binary")).alias("fingerprint"),
        )
    )
    has_id = isnotnull("doc_id")
    first_id = F.min("doc_id").cast("long").alias("first_id")
    distinct = materialize(
        fingerprints.where(has_id).groupBy("fingerprint").agg(first_id)
    )
    nodes = distinct.withColumn("node", col("fingerprint"))
    components = with_component_ids(nodes, find_hamming_links(nodes, max_distance))
    component_id = when(has_id, col("component_id"))
    return (
        salted_join(fingerprints, components, ["fingerprint"], "doc_id")
        .select(*DOCUMENT_KEY, "fingerprint", component_id.alias("component_id"))
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def drop_near_duplicates(documents: DataFrame, **settings) -> DataFrame:
    """Return the documents kept by `simhash_components`, deduplicated and with all columns."""
    kept_keys = (
        simhash_components(documents, **settings).where("kept").select(*DOCUMENT_KEY)
    )
    return join_documents(kept_keys.distinct(), documents, distinct=True).select(
        "document.*"
    )
