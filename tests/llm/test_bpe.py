"""Test the trie-based BPE encoder against the ``tokenizers`` library and a naive implementation."""

import hashlib
import json
import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bondmill.llm import bpe, queries, recipe
from bondmill.llm.bpe import BytePairCodec, decode, encode, round_trip
from bondmill.llm.merge_trie import MergeTrie
from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    random_prose,
    with_clashing_columns,
)

SPECIAL_TOKEN_TEXTS = [
    "a<|endoftext|>b <|startoftext|><|endoftext|>",
    "<|ENDOFTEXT|> it's we'LL 'd a</w> 1984",
]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def run_reference_tokenizer(
    tokenizer: Tokenizer, text: str | None
) -> tuple[bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return pack_token_ids(ids), tokenizer.decode(ids, skip_special_tokens=False)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request, vocabularies) -> tuple[BytePairCodec, Tokenizer]:
    path = vocabularies / request.param
    return BytePairCodec(path), Tokenizer.from_file(str(path))


@pytest.mark.parametrize("seed", range(20))
def test_trie_matches_sequential_merges(seed):
    rng = random.Random(seed)
    tokens, merges = ["a", "b"], []
    while len(merges) < 14:
        if (
            "".join(pair := rng.choices(tokens, k=2)) not in tokens
            and len("".join(pair)) < 7
        ):
            merges.append(pair)
            tokens.append("".join(pair))

    def apply_merges(word: str) -> list[int]:
        delimited = "".join(f"[{letter}]" for letter in word)
        for left, right in merges:
            delimited = delimited.replace(f"[{left}][{right}]", f"[{left}{right}]")
        return list(map(tokens.index, delimited[1:-1].split("][")))

    words = [
        "".join(letters)
        for length in range(1, 10)
        for letters in product("ab", repeat=length)
    ]
    trie = MergeTrie(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, None
    )
    assert trie.encode(words) == {word: apply_merges(word) for word in words}


@settings(deadline=None, database=None, max_examples=150)
@given(
    texts=st.lists(
        st.text() | st.text("aes' \ń.Σ<|>") | st.sampled_from(SPECIAL_TOKEN_TEXTS),
        min_size=1,
    )
)
def test_codec_matches_reference_tokenizer_on_arbitrary_text(both, texts):
    codec, tokenizer = both
    ids = pa.concat_arrays(list(codec.encode([pa.array(["skipped", *texts])[1:]])))
    actual = list(zip(ids.to_pylist(), codec.decode(ids).to_pylist()))
    assert actual == [run_reference_tokenizer(tokenizer, text) for text in texts]


def test_encodes_and_decodes_edge_case_rows_on_spark(spark, both):
    codec, tokenizer = both
    rows = make_edge_case_rows() + [(50, "very long " * 120_000), (51, "after it")]
    encoded_df = encode(with_clashing_columns(documents(spark, rows)), codec)
    expected = [
        (doc_id, *run_reference_tokenizer(tokenizer, text)) for doc_id, text in rows
    ]
    assert collect_rows(encoded_df) == [
        (doc_id, ids, len(ids) // 4) for doc_id, ids, _ in expected
    ]
    assert collect_rows(decode(encoded_df, codec)) == [
        (doc_id, text) for doc_id, _, text in expected
    ]
    assert round_trip(documents(spark, []), codec).collect() == []


def test_word_deduplication_across_batches_preserves_encoding(both, monkeypatch):
    codec, tokenizer = both
    monkeypatch.setattr(bpe, "_SHARING_BYTES", 2_000)
    texts = [random_prose(random.Random(seed), 5) for seed in range(40)]
    ids = pa.concat_arrays(
        list(codec.encode(pa.array(texts[i : i + 3]) for i in range(0, 40, 3)))
    )
    assert ids.to_pylist() == [
        run_reference_tokenizer(tokenizer, text)[0] for text in texts
    ]


def test_decode_skips_unknown_ids_and_maps_null_to_empty_string(both):
    codec, tokenizer = both
    ids = [500, 4_000_000, 600]
    assert codec.decode(pa.array([pack_token_ids(ids), None])).to_pylist() == [
        tokenizer.decode(ids),
        "",
    ]


def test_rejects_unsupported_tokenizer_option(vocabularies, tmp_path):
    config = json.loads((vocabularies / recipe.VOCABULARY_FILE).read_text())
    config["added_tokens"][0]["lstrip"] = True
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="plain byte-level"):
        BytePairCodec(tmp_path / "changed.json")


def test_token_digests_match_reference_tokenizer(spark, medium_tables, vocabularies):
    tokenizer = Tokenizer.from_file(str(vocabularies / recipe.VOCABULARY_FILE))
    expected = []
    for doc_id, text in collect_rows(
        recipe.read_table(spark, medium_tables, "documents").select("doc_id", "text")
    ):
        ids, decoded = run_reference_tokenizer(tokenizer, text)
        expected.append(
            (
                doc_id,
                len(ids) // 4,
                *(hashlib.sha256(b).hexdigest() for b in (ids, decoded.encode())),
            )
        )
    assert_same_rows(
        collect_rows(queries.token_digests(spark, medium_tables)), expected
    )
