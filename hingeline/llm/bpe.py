"""BPE encoding and decoding, with long texts encoded in parallel by tree concatenation.

A long text is recursively split at its midpoint, ignoring word boundaries, into short leaves that
are distributed across the cluster and encoded independently. Sibling encodings are then merged
bottom-up: a window around each boundary is re-encoded, and doubled until it matches both sides.
A sequence is a valid BPE encoding if and only if every adjacent token pair is, so encodings that
overlap in whole tokens can be spliced.

Token ids are packed as little-endian unsigned 32-bit integers, which trainers can memory-map.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from tokenizers import Tokenizer

from hingeline.functions.matrices import split_batches
from hingeline.llm.spans import split_by_bytes
from hingeline.llm.text import DOCUMENT_KEY, text_hash, text_or_empty
from hingeline.runtime import map_batches

TOKEN_ID = np.dtype("<u4")
INITIAL_WINDOW_CHARS = 64
# BPE merges need only one overlapping token; more keep the pre-tokenizer's context in the window.
MIN_OVERLAP_TOKENS = 4
# Approximate byte limits for the text split into words at once and for the per-task word cache.
# Together they bound a task's memory usage.
BATCH_BYTES = 4 * 1024 * 1024
KNOWN_BYTES = 32 * 1024 * 1024
WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
BATCH_ROWS = 256
WHITESPACE_PROBE_TEXT = " It's 12  b.\tC\n\nd\x0b'e\x0c?\r\nf "


class TokenizerCodec:
    """Encoder and decoder backed by a `tokenizers` file, loaded lazily once per task."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._known = WORD_CACHE_SCHEMA.empty_table()

    def encode(self, text: str) -> np.ndarray:
        """Encode a text to token ids, without added special tokens, truncation or padding."""
        return np.array(self._ids(text), TOKEN_ID)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts to packed token ids, equivalent to calling `encode` on each."""
        if not self._drops_white_space:
            return pa.array(
                [self.encode(text.as_py()).tobytes() for text in texts], pa.binary()
            )
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = words.values.dictionary_encode()
        return _concat_binary_parts(
            self._word_ids(encoded.dictionary),
            encoded.indices,
            words.offsets.to_numpy(),
        )

    def decode_all(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed ids, keeping special tokens and skipping unknown ids."""
        rows = [np.frombuffer(ids or b"", TOKEN_ID) for ids in packed_ids.to_pylist()]
        if self._tokenizer.decoder is not None:
            decode = partial(self._tokenizer.decode, skip_special_tokens=False)
            return pa.array([decode(ids.tolist()) for ids in rows], pa.string())
        # Without a decoder the library joins tokens with spaces, which Arrow does much faster.
        indices = np.minimum(np.concatenate(rows), len(self._spaced_tokens) - 1)
        joined = _concat_binary_parts(
            self._spaced_tokens, indices, np.cumsum([0, *map(len, rows)])
        )
        return pc.binary_replace_slice(joined, 0, 1, b"").cast(pa.string())

    @cached_property
    def first_window(self) -> int:
        """Initial window radius in characters, large enough to cover any added token."""
        return INITIAL_WINDOW_CHARS + max(map(len, self._added_tokens()), default=0)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spaced_tokens(self) -> pa.Array:
        """Space-prefixed tokens indexed by id. Unused ids and a trailing sentinel are empty."""
        n_ids = max(self._tokenizer.get_vocab().values()) + 1
        tokens = map(self._tokenizer.id_to_token, range(n_ids + 1))
        return pa.array(
            ["" if token is None else f" {token}" for token in tokens], pa.binary()
        )

    @cached_property
    def _drops_white_space(self) -> bool:
        """Whether whitespace is only a word delimiter, so encodings can be cached per word."""
        sample = " ".join([WHITESPACE_PROBE_TEXT, *self._added_tokens()])
        per_word_ids = [token for word in sample.split() for token in self._ids(word)]
        has_pre_tokenizer = self._tokenizer.pre_tokenizer is not None
        return (
            has_pre_tokenizer
            and not self._ids(" ")
            and self._ids(sample) == per_word_ids
        )

    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the packed ids for an array of distinct words, encoding only cache misses."""
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        starts = range(0, len(misses), BATCH_ROWS)
        batches = [self._learn(misses.slice(start, BATCH_ROWS)) for start in starts]
        new_entries = pa.Table.from_batches(batches, WORD_CACHE_SCHEMA).combine_chunks()
        retained_entries = self._known if self._known.nbytes < KNOWN_BYTES else hits
        self._known = pa.concat_tables([retained_entries, new_entries])
        lookup = pa.concat_tables([hits, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _learn(self, words: pa.Array) -> pa.RecordBatch:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        bounds = TOKEN_ID.itemsize * np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )
        ids = _split_buffer(pa.py_buffer(np.array(encoding.ids, TOKEN_ID)), bounds)
        return pa.record_batch([words, ids], schema=WORD_CACHE_SCHEMA)


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = 32_768,
    with_decoded: bool = False,
) -> DataFrame:
    """Return `doc_id` and packed token `ids` per document, identical to encoding its full text.

    `with_decoded` adds a `decoded` column in the same pass. Texts of up to `leaf_chars` characters
    form a single leaf and are encoded map-side; only longer texts are shuffled. Null and empty
    texts produce no ids. The tokenizer file is read on the driver and serialized with the job.
    """
    codec = TokenizerCodec(tokenizer_path)
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    is_leaf = F.length("text") <= leaf_chars
    output_schema = "doc_id long, ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    leaf_schema = "doc_id long, text_hash long, place long, text string"

    def to_output_batch(encoded: pa.RecordBatch) -> pa.RecordBatch:
        batch = encoded.select(["doc_id", "ids"])
        return _with_decoded(codec, batch) if with_decoded else batch

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in split_by_bytes(batch["text"], BATCH_BYTES):
                yield batch[span].append_column(
                    "ids", codec.encode_all(batch["text"][span])
                )

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(to_output_batch, split_batches(encode_leaves(batches), BATCH_ROWS))

    def split_long_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in split_batches(batches, 1):
            leaf_texts = split_into_leaves(row["text"][0].as_py(), leaf_chars)
            keys = row.select(DOCUMENT_KEY).take([0] * len(leaf_texts))
            indexed = keys.append_column("place", pa.array(range(len(leaf_texts))))
            yield indexed.append_column("text", pa.array(leaf_texts))

    def merge_document_leaves(leaves: pa.Table) -> pa.Table:
        columns = leaves.sort_by("place").to_pydict()
        encodings = [
            np.frombuffer(packed_ids, TOKEN_ID) for packed_ids in columns["ids"]
        ]
        _, ids = merge_leaves(codec, list(zip(columns["text"], encodings)))
        doc_id = pa.array(columns["doc_id"][:1], pa.int64())
        row = to_output_batch(
            pa.record_batch({"doc_id": doc_id, "ids": [ids.tobytes()]})
        )
        return pa.table(row).append_column("count", leaves["count"][:1])

    long_texts = texts.where(~is_leaf).select("doc_id", text_hash(), "text")
    leaves = map_batches(long_texts, split_long_texts, leaf_schema)
    # The groupBy shuffles leaves across the cluster and ensures duplicate rows are encoded once.
    distinct_leaves = leaves.groupBy(leaves.columns).count()
    encoded_long_texts = (
        map_batches(
            distinct_leaves, encode_leaves, f"{leaf_schema}, count long, ids binary"
        )
        .groupBy(*DOCUMENT_KEY)
        .applyInArrow(merge_document_leaves, f"{output_schema}, count long")
        .withColumn("copy", explode(sequence(lit(1), "count")))
        .drop("count", "copy")
    )
    return map_batches(
        texts.where(is_leaf), encode_short_texts, output_schema
    ).unionByName(encoded_long_texts)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode packed `ids`, returning `doc_id` and `decoded`. Null ids decode to an empty string."""
    codec = TokenizerCodec(tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_ROWS):
            yield _with_decoded(codec, batch).drop_columns("ids")

    rows = encoded.select(col("doc_id").cast("long"), "ids")
    return map_batches(rows, decode, "doc_id long, decoded string")


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve a text into ordered leaves of at most `leaf_chars` characters."""
    if len(text) <= max(leaf_chars, 1):
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_leaves(
    codec: TokenizerCodec, leaves: Sequence[tuple[str, np.ndarray]]
) -> tuple[str, np.ndarray]:
    """Recursively merge (text, ids) leaves into the full text and its token ids."""
    if len(leaves) == 1:
        return leaves[0]
    left, left_ids = merge_leaves(codec, leaves[: len(leaves) // 2])
    right, right_ids = merge_leaves(codec, leaves[len(leaves) // 2 :])
    radius = codec.first_window
    while True:
        tail, head = left[-radius:], right[:radius]
        window_ids = codec.encode(tail + head)
        # If a side fits entirely in the window, all of its ids are replaced.
        left_trim = (len(left_ids), 0)
        right_trim = (len(right_ids), 0)
        if len(tail) < len(left):
            left_trim = _find_splice_offsets(
                tail, left_ids, codec.encode(tail), window_ids
            )
        if len(head) < len(right):
            right_trim = _find_splice_offsets(
                head, right_ids[::-1], codec.encode(head)[::-1], window_ids[::-1]
            )
        if left_trim and right_trim and left_trim[1] + right_trim[1] <= len(window_ids):
            middle_ids = window_ids[left_trim[1] : len(window_ids) - right_trim[1]]
            parts = [
                left_ids[: len(left_ids) - left_trim[0]],
                middle_ids,
                right_ids[right_trim[0] :],
            ]
            return left + right, np.concatenate(parts)
        radius *= 2


def _find_splice_offsets(
    overlap_text: str,
    side_ids: np.ndarray,
    overlap_ids: np.ndarray,
    window_ids: np.ndarray,
) -> tuple[int, int] | None:
    """Return how many ids to trim from the side's end and the window's start, or None if unsafe.

    `overlap_text` is the part of the side inside the window, and all ids are ordered toward the
    boundary. The overlap's own encoding starts where the window starts and ends where the side
    ends, which aligns the two.
    """
    # Unicode normalisation can span any number of combining marks.
    if all(
        unicodedata.category(character).startswith("M") for character in overlap_text
    ):
        return None
    n_unchanged = _common_prefix_length(overlap_ids, window_ids)
    n_changed = len(overlap_ids) - n_unchanged
    n_shared = _common_prefix_length(overlap_ids[::-1], side_ids[::-1]) - n_changed
    return (n_changed, n_unchanged) if n_shared >= MIN_OVERLAP_TOKENS else None


def _common_prefix_length(ids: np.ndarray, other: np.ndarray) -> int:
    length = min(len(ids), len(other))
    mismatches = np.flatnonzero(ids[:length] != other[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _split_buffer(data: pa.Buffer, bounds: np.ndarray) -> pa.Array:
    """Split a buffer at the byte offsets in `bounds` into a zero-copy binary array."""
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def _concat_binary_parts(
    parts: pa.Array, places: pa.Array | np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Gather `parts` at the indices in `places` and concatenate each group delimited by `bounds`."""
    _, offsets, data = parts.take(places).buffers()
    return _split_buffer(data, np.frombuffer(offsets, np.int32)[bounds])


def _with_decoded(codec: TokenizerCodec, batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.append_column("decoded", codec.decode_all(batch["ids"]))
