import functools
import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hingeline.llm import bpe, queries
from hingeline.llm.bpe import (
    TokenizerCodec,
    merge_leaves,
    decode_documents,
    encode_documents,
    split_into_leaves,
)
from hingeline.llm.queries import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    frame,
    generate_text,
    to_sorted_tuples,
)

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *"a ab the Σ İ ß 1 23 ! ' 's 'll . - 漢 🙂 <|endoftext|> <| |>".split(),
    *" \n\t  \x85\x1ć̖̣각",
]
FRAGMENT_RUNS = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 7, 90, 333]))
)


@functools.cache
def loaded(name: str) -> tuple[Tokenizer, TokenizerCodec]:
    return Tokenizer.from_file(get_tokenizer_path(name)), TokenizerCodec(
        get_tokenizer_path(name)
    )


def round_trip(name: str, row: dict) -> dict:
    reference, _ = loaded(name)
    ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
    decoded = reference.decode(ids, skip_special_tokens=False)
    return row | {"ids": np.array(ids, "<u4").tobytes(), "decoded": decoded}


def assert_batch_matches_reference(
    name: str, codec: TokenizerCodec, texts: list[str]
) -> None:
    expected = [round_trip(name, {"text": text}) for text in texts]
    packed = codec.encode_all(pa.array(["sliced off", *texts])[1:])
    assert packed.to_pylist() == [row["ids"] for row in expected]
    assert codec.decode_all(packed).to_pylist() == [row["decoded"] for row in expected]


def assert_tree_matches_reference(name: str, text: str, leaf_chars: int) -> None:
    reference, codec = loaded(name)
    leaves = [
        (leaf, codec.encode(leaf)) for leaf in split_into_leaves(text, leaf_chars)
    ]
    merged_text, ids = merge_leaves(codec, leaves)
    assert (merged_text, ids.tolist()) == (
        text,
        reference.encode(text, add_special_tokens=False).ids,
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=400, deadline=None, derandomize=True)
@for_all(runs=FRAGMENT_RUNS, leaf_chars=st.integers(20, 400))
def test_merged_leaves_match_full_text_encoding(name, runs, leaf_chars):
    assert_tree_matches_reference(
        name, "".join(fragment * repeats for fragment, repeats in runs), leaf_chars
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=150, deadline=None, derandomize=True)
@for_all(batch=st.lists(FRAGMENT_RUNS, min_size=1, max_size=4))
def test_batch_encoding_matches_per_text_encoding(name, batch):
    texts = [
        "".join(fragment * repeats for fragment, repeats in runs) for runs in batch
    ]
    assert_batch_matches_reference(name, loaded(name)[1], texts)


def test_code_points_between_letters_match_reference():
    texts = [f"a{chr(code_point)}b" for code_point in range(0x3100)]
    assert_batch_matches_reference(TOKENIZERS[0], loaded(TOKENIZERS[0])[1], texts)


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_BYTES", 3000)
    codec = TokenizerCodec(get_tokenizer_path(TOKENIZERS[0]))
    for texts in (
        [""],
        [generate_text(0, 200)],
        [" "],
        [generate_text(1, 200), generate_text(0, 50)],
        [generate_text(1, 200)],
    ):
        assert_batch_matches_reference(TOKENIZERS[0], codec, texts)


def test_decode_skips_unknown_ids():
    reference, codec = loaded(TOKENIZERS[0])
    rows = [[2**32 - 1], [60_000, 320, 49_408, 49_407], []]
    packed = pa.array([np.array(ids, "<u4").tobytes() for ids in rows])
    assert codec.decode_all(packed).to_pylist() == reference.decode_batch(rows, False)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_merge_leaves_handles_long_range_boundary_effects(name):
    combining_marks = "a" + "̖" * 2000 + "́"
    for text in (
        "a" * 3001,
        combining_marks,
        " " * 3001 + "x",
        "".join(generate_text(0, 900).split()),
    ):
        assert_tree_matches_reference(name, text, 200)


def test_ignores_truncation_and_padding_and_supports_added_tokens_with_spaces(tmp_path):
    reference = Tokenizer.from_file(get_tokenizer_path(TOKENIZERS[0]))
    reference.add_tokens(["sea otter"])
    expected = reference.encode("a sea otter swims").ids
    reference.enable_truncation(2)
    reference.enable_padding(length=9)
    reference.save(str(tmp_path / "tokenizer.json"))
    assert (
        TokenizerCodec(tmp_path / "tokenizer.json").encode("a sea otter swims").tolist()
        == expected
    )


def test_merge_leaves_reencodes_only_small_windows_for_prose(monkeypatch):
    _, codec = loaded(TOKENIZERS[0])
    encode, windows = codec.encode, []
    leaves = [
        (leaf, encode(leaf))
        for leaf in split_into_leaves(generate_text(0, 20_000), 4000)
    ]
    monkeypatch.setattr(
        codec, "encode", lambda text: windows.append(text) or encode(text)
    )
    merge_leaves(codec, leaves)
    assert 0 < max(map(len, windows)) < 400


@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_case_documents_match_reference(spark, name):
    path = get_tokenizer_path(name)
    columns = ("doc_id", "ids", "decoded")
    encoded = encode_documents(
        frame(spark, EDGE_CASE_DOCUMENTS), path, leaf_chars=300, with_decoded=True
    )
    expected = [round_trip(name, row) for row in EDGE_CASE_DOCUMENTS]
    assert to_sorted_tuples(encoded, *columns) == to_sorted_tuples(expected, *columns)


def test_byte_level_round_trip_is_lossless(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    null_ids_df = frame(spark, [{"doc_id": 1000}], "doc_id long, ids binary").select(
        "doc_id", "ids"
    )
    encoded = encode_documents(frame(spark, EDGE_CASE_DOCUMENTS), path).union(
        null_ids_df
    )
    expected = [(row["doc_id"], row["text"] or "") for row in EDGE_CASE_DOCUMENTS] + [
        (1000, "")
    ]
    decoded = decode_documents(encoded, path)
    assert to_sorted_tuples(decoded, "doc_id", "decoded") == sorted(expected, key=repr)


def test_query_matches_reference(spark, data_dir, given):
    def to_digest_row(row):
        contents = row["ids"], row["decoded"].encode()
        hashes = (hashlib.sha256(content).hexdigest() for content in contents)
        return row["doc_id"], len(row["ids"]) // 4, *hashes

    expected = [
        to_digest_row(round_trip(queries.BPE_TOKENIZER, row))
        for row in given("documents")
    ]
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, data_dir).collect())
    ) == sorted(expected)


def test_empty_input(spark):
    assert (
        encode_documents(frame(spark, []), get_tokenizer_path(TOKENIZERS[0])).collect()
        == []
    )
