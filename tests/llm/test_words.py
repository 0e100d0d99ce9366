"""Tests for vectorized tokenization against a pure Python reference implementation."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bondmill.llm.batches import value_slices, drop_singleton_keys
from bondmill.llm.words import Words
from tests.compare import collect_rows
from tests.llm.texts import split_words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab \n\x00é ", max_size=60)), st.integers(0, 2))
def test_tokenization_matches_reference_without_hash_collisions(texts, offset):
    words = Words(pa.array(texts, pa.string())[offset:])
    expected = [split_words(text) for text in texts[offset:]]
    actual = [
        words.bytes[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_long_word_hashes_depend_on_every_byte_position():
    texts = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(Words(pa.array(texts)).hashes())) == len(texts)


def test_slices_are_bounded_and_do_not_split_long_texts():
    texts = ["short"] * 50 + ["long" * 5000, None] + ["short"] * 50
    slices = [
        part.to_pylist() for part in value_slices(pa.array(texts), slice_bytes=2000)
    ]
    assert sum(slices, []) == texts
    assert max(map(len, slices)) <= 8


def test_duplicate_keys_are_preserved_across_batch_boundaries(spark, tiny_batches):
    keys = [*range(300), *range(0, 300, 7), *[150] * 200]
    df = spark.createDataFrame(list(enumerate(keys)), "id long, key long")
    retained_counts = Counter(
        key for _, key in collect_rows(drop_singleton_keys(df, "key", ["id"]))
    )
    assert all(
        retained_counts[key] == count
        for key, count in Counter(keys).items()
        if count > 1
    )
    assert len(retained_counts) < 150
