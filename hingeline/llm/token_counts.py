"""Count tokens under a unigram model, using a trie to share Viterbi scores between words.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
the distinct pre-tokens of its texts into a trie, computes the forward score once per node, and
looks up every occurrence at its terminal node. No text is shuffled.
"""

import math
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import from_arrow_type
from sentencepiece import SentencePieceProcessor

from hingeline.llm.spans import split_by_bytes
from hingeline.llm.text import text_or_empty

# SentencePiece encodes a space as this marker. It never follows a different character in a piece.
SPACE_MARKER = "▁"
# An unknown character scores this much lower than the rarest piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
# Approximate bytes of text per trie, which bounds task memory. Individual texts are not split.
TRIE_BYTES = 12 * 1024 * 1024
COUNTS_TYPE = pa.struct(
    {
        "n_pre_tokens": pa.int64(),
        "n_tokens": pa.int64(),
        "log_probability": pa.float64(),
    }
)


class UnigramModel:
    """A SentencePiece vocabulary, with each piece's log probability in `scores`.

    Unigram models provide their own probabilities. BPE models only rank their pieces, so
    probabilities are derived from the ranks by Zipf's law and token counts are approximate.
    """

    def __init__(self, model_bytes: bytes):
        model = self._processor = SentencePieceProcessor(model_proto=model_bytes)
        all_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece
            for piece in all_ids
            if not any(check(piece) for check in special_checks)
        ]
        scores = [model.get_score(piece) for piece in ids]
        if all(score.is_integer() for score in scores):
            ranks = range(1, len(ids) + 1)
            harmonic = sum(1 / rank for rank in ranks)
            scores = [-math.log(rank * harmonic) for rank in ranks]
        self.scores = dict(zip(model.id_to_piece(ids), scores, strict=True))
        self.spells_bytes = any(map(model.is_byte, all_ids))

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Normalise each text and split it before every run of spaces. Parts may be empty."""
        normalised = (self._processor.normalize(text.as_py()) for text in texts)
        delimited = [
            text.replace(SPACE_MARKER, f" {SPACE_MARKER}").replace(
                f"{SPACE_MARKER} ", SPACE_MARKER
            )
            for text in normalised
        ]
        return pc.split_pattern(pa.array(delimited, pa.large_string()), " ")


class ForwardTrie:
    """A trie whose nodes store the score and token count of their prefix's best segmentation.

    Pre-tokens are inserted in sorted order, so each branches off the previous one's path and
    nodes need no child pointers.

    Ties between segmentations are broken in favour of the longer last piece. An out-of-vocabulary
    character counts as one token per UTF-8 byte with `byte_fallback`, otherwise as one token.
    """

    def __init__(self, pieces: dict[str, float], byte_fallback: bool):
        suffixes = {piece[start:] for piece in pieces for start in range(len(piece))}
        self._pieces = pieces
        # Indexing every suffix of every piece lets the backward search stop early.
        self._endings = dict.fromkeys(suffixes, -math.inf) | pieces
        self._unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self._spells_bytes = byte_fallback
        self.clear()

    def clear(self) -> None:
        """Remove all nodes except the root."""
        self.scores, self.counts = array("d", [0.0]), array("q", [0])
        self._last, self._path = "", [0]

    def insert(self, pre_token: str) -> int:
        """Add any missing nodes for a pre-token and return its terminal node."""
        path, prefix_length = self._path, 0
        for char, previous_char in zip(pre_token, self._last):
            if char != previous_char:
                break
            prefix_length += 1
        del path[prefix_length + 1 :]
        self._last = pre_token
        for end in range(prefix_length + 1, len(pre_token) + 1):
            path.append(self._add_node(pre_token, end))
        return path[-1]

    def _add_node(self, pre_token: str, end: int) -> int:
        """Add a node for `pre_token[:end]`, scored by the best ancestor and final piece."""
        suffix_scores = self._endings
        scores = self.scores
        path = self._path
        best_score = -math.inf
        previous = path[-1]
        n_added = 1
        if pre_token[end - 1] not in self._pieces:
            best_score = scores[previous] + self._unknown
            n_added = len(pre_token[end - 1].encode()) if self._spells_bytes else 1
        start = end - 1
        while (
            start >= 0
            and (piece_score := suffix_scores.get(pre_token[start:end])) is not None
        ):
            score = scores[path[start]] + piece_score
            if score >= best_score:
                best_score = score
                previous = path[start]
                n_added = 1
            start -= 1
        scores.append(best_score)
        self.counts.append(self.counts[previous] + n_added)
        return len(scores) - 1


def count_tokens(
    documents: DataFrame, model_path: str, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns plus `n_pre_tokens`, `n_tokens` and `log_probability` per text.

    Counts use the most probable segmentation and exclude BOS and EOS tokens. Null and empty
    texts get zeros. The SentencePiece model file is read on the driver.
    """
    model_bytes = Path(model_path).read_bytes()

    @arrow_udf(from_arrow_type(COUNTS_TYPE))
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = UnigramModel(model_bytes)
        trie = ForwardTrie(model.scores, model.spells_bytes)
        for texts in batches:
            chunks = (
                model.pre_tokens(texts[span])
                for span in split_by_bytes(texts, TRIE_BYTES)
            )
            yield pa.concat_arrays(
                [_compute_token_counts(trie, chunk) for chunk in chunks]
            )

    counts = count_tokens_udf(text_or_empty()).alias("counts")
    return documents.select(struct(*keep).alias("kept"), counts).select(
        "kept.*", "counts.*"
    )


def _compute_token_counts(trie: ForwardTrie, texts: pa.ListArray) -> pa.StructArray:
    """Compute a `COUNTS_TYPE` struct for each list of pre-tokens."""
    encoded = texts.flatten().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    trie.clear()
    terminals = np.empty(len(order), np.int64)
    terminals[order] = list(
        map(trie.insert, encoded.dictionary.take(order).to_pylist())
    )
    nodes = terminals[encoded.indices.to_numpy()]
    row_ids = pc.list_parent_indices(texts).to_numpy()
    metrics = (
        nodes > 0,
        np.asarray(trie.counts)[nodes],
        np.asarray(trie.scores)[nodes],
    )
    totals = [np.bincount(row_ids, metric, len(texts)) for metric in metrics]
    return pa.StructArray.from_arrays(totals, COUNTS_TYPE.names).cast(COUNTS_TYPE)
