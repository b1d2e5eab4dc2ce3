from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from hingeline.llm import queries, token_counts
from hingeline.llm.token_counts import ForwardTrie, UnigramModel, count_tokens
from tests.llm.support import EDGE_CASE_DOCUMENTS, frame, to_sorted_tuples


@pytest.fixture(scope="module")
def path():
    return queries.get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def viterbi(path):
    """Return a reference Viterbi segmenter over the full normalized text (no pre-tokenization or trie)."""
    scores = UnigramModel(Path(path).read_bytes()).scores
    normalize = SentencePieceProcessor(model_file=path).normalize
    unknown_score = min(scores.values()) - 10
    max_piece_length = max(map(len, scores))

    def segment(text: str | None) -> tuple[float, int]:
        text, best = normalize(text or ""), [(0.0, 0)]
        for end, character in enumerate(text, 1):
            candidates = [
                (best[start][0] + scores[text[start:end]], best[start][1] + 1)
                for start in range(max(0, end - max_piece_length), end)
                if text[start:end] in scores
            ]
            if character not in scores:
                candidates.append(
                    (best[-1][0] + unknown_score, best[-1][1] + len(character.encode()))
                )
            best.append(max(candidates, key=lambda candidate: candidate[0]))
        return best[-1]

    return segment


def insert_and_get_node_stats(
    trie: ForwardTrie, *pre_tokens: str
) -> list[tuple[int, float]]:
    return [
        (trie.counts[node], trie.scores[node]) for node in map(trie.insert, pre_tokens)
    ]


def test_trie_matches_hand_computed_values_and_scores_each_prefix_once():
    trie = ForwardTrie({"a": -3, "b": -3, "c": -3, "ab": -2, "bc": -1, "abc": -9}, True)
    assert insert_and_get_node_stats(trie, "ab", "abc", "abc", "abé") == [
        (1, -2),
        (2, -4),
        (2, -4),
        (3, -2 - 19),
    ]
    assert len(trie.scores) == len(["", "a", "ab", "abc", "abé"])


def test_tie_break_prefers_longer_piece():
    assert insert_and_get_node_stats(
        ForwardTrie({"a": -1, "aa": -2}, False), "aa", "é"
    ) == [(1, -2), (1, -12)]


@pytest.mark.parametrize("trie_bytes", [50, token_counts.TRIE_BYTES])
def test_edge_case_documents_match_reference_viterbi(
    spark, path, viterbi, monkeypatch, trie_bytes
):
    monkeypatch.setattr(token_counts, "TRIE_BYTES", trie_bytes)
    actual = count_tokens(
        frame(spark, EDGE_CASE_DOCUMENTS), path, ("doc_id", "text")
    ).collect()
    assert to_sorted_tuples(actual, "doc_id") == to_sorted_tuples(
        EDGE_CASE_DOCUMENTS, "doc_id"
    )
    for row in actual:
        assert (row.log_probability, row.n_tokens) == pytest.approx(viterbi(row.text))


def test_query_matches_reference_viterbi_and_approximates_bpe_count(
    spark, data_dir, given, path, viterbi
):
    texts = {row["doc_id"]: row["text"] or "" for row in given("documents")}
    actual = {
        row.doc_id: row.n_tokens
        for row in queries.token_counts(spark, data_dir).collect()
    }
    assert actual == {doc_id: viterbi(text)[1] for doc_id, text in texts.items()}
    bpe_ids = SentencePieceProcessor(model_file=path).encode(
        list(texts.values()), num_threads=1
    )
    assert sum(actual.values()) == pytest.approx(sum(map(len, bpe_ids)), rel=0.05)


def test_counts_match_reference_unigram_tokenizer_with_same_vocabulary(spark, path):
    pieces = [*UnigramModel(Path(path).read_bytes()).scores.items(), ("<unk>", 0.0)]
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    reference = Tokenizer(
        Unigram(pieces + byte_pieces, len(pieces) - 1, byte_fallback=True)
    )
    normalize = SentencePieceProcessor(model_file=path).normalize
    for row in count_tokens(
        frame(spark, EDGE_CASE_DOCUMENTS), path, ("text",)
    ).collect():
        assert row.n_tokens == len(reference.encode(normalize(row.text or "")))


def test_empty_input(spark, path):
    assert count_tokens(frame(spark, []), path).collect() == []
