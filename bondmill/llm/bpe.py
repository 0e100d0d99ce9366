"""Encode and decode a corpus with a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

Results match that library's ``encode(text, add_special_tokens=False)``, without truncation or padding,
and its ``decode(ids, skip_special_tokens=False)``. Encoding uses the library only for normalisation and
pre-tokenisation, so that its Unicode tables apply; the tokens come from :class:`MergeTrie`.

``token_ids`` is a binary column of little-endian unsigned 32-bit integers, the format that training
data loaders memory-map. There is no shuffle: each task encodes the distinct words in its partition.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length, make_valid_utf8
from tokenizers import Tokenizer

from bondmill.llm.arrays import lengths_to_offsets
from bondmill.llm.batches import (
    pack_segments,
    release_memory,
    make_struct_array,
    select_text_columns,
    unpack_segments,
    value_slices,
)
from bondmill.llm.merge_trie import MergeTrie
from bondmill.llm.words import WHITE_SPACE

Fragments = tuple[pa.DictionaryArray, np.ndarray]
"""The flattened, dictionary-encoded fragments of a batch of texts, and each text's offset into them."""

_ID_TYPE = "<u4"
# Bytes of text to buffer and deduplicate words across. A task needs about four times this much memory.
_SHARING_BYTES = 2**23
# Latin-1 letters, which are handled identically in every Unicode version.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class BytePairCodec:
    """A serialisable BPE codec loaded from a vocabulary file. Unsupported options raise ``ValueError``."""

    def __init__(self, path: str | Path):
        tokenizer = Tokenizer.from_file(str(path))
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        options = [model.get(name) for name in _MODEL_OPTIONS]
        options += [
            token[name] for token in added_tokens for name in _ADDED_TOKEN_OPTIONS
        ]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or any(options)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self._trie = MergeTrie(
            model["vocab"], model["merges"], model["end_of_word_suffix"]
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._token_texts = pa.array(
            map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1))
        )
        special_has_whitespace = any(text.split() != [text] for text in self._special)
        self._drops_white_space = not special_has_whitespace and not self._words_of(
            WHITE_SPACE.decode()
        )
        self._letter_spellings = {
            ord(letter): "".join(self._words_of(letter.lower()))
            for letter in _PLAIN_LETTERS
        }
        self._has_plain_words = self._plain_words_hold()

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Yield the packed token ids of each text, in slices that preserve input order."""
        buffer, buffered_bytes = [], 0
        for texts in chain.from_iterable(map(value_slices, batches)):
            buffer.append(self._fragments(texts.fill_null("")))
            buffered_bytes += texts.nbytes
            if buffered_bytes >= _SHARING_BYTES:
                yield from self._encode_together(buffer)
                buffer, buffered_bytes = [], 0
                release_memory()
        if buffer:
            yield from self._encode_together(buffer)
        buffer.clear()
        release_memory()

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each packed sequence to text, skipping out-of-vocabulary ids."""
        ids, lengths = unpack_segments(token_ids, _ID_TYPE)
        tokens = self._token_texts.take(
            pa.array(ids, mask=ids >= len(self._token_texts))
        )
        offsets = lengths_to_offsets(lengths)
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        sequences = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), tokens.drop_null()
        )
        if self._decoder is None:
            return pc.binary_join(sequences, " ")
        return pa.array(map(self._decoder.decode, sequences.to_pylist()), pa.string())

    def _fragments(self, texts: pa.Array) -> Fragments:
        """Split texts on whitespace if the tokenizer discards it; otherwise keep each text whole."""
        if not self._drops_white_space:
            return texts.dictionary_encode(), np.arange(len(texts) + 1)
        fragments = pc.ascii_split_whitespace(texts)
        return fragments.flatten().dictionary_encode(), fragments.offsets.to_numpy()

    def _encode_together(self, slices: list[Fragments]) -> Iterator[pa.Array]:
        uniques, codes = _factorize_sorted(
            pa.concat_arrays([fragments.dictionary for fragments, _ in slices])
        )
        release_memory()
        encodings = self._encode_fragments(uniques)
        release_memory()
        for fragments, offsets in slices:
            ids = encodings.take(codes[fragments.indices.to_numpy()])
            codes = codes[len(fragments.dictionary) :]
            yield pack_segments(
                ids.flatten().to_numpy().astype(_ID_TYPE),
                np.diff(ids.offsets.to_numpy()[offsets]),
            )

    def _plain_words_hold(self) -> bool:
        """Check that Latin-1 letters pre-tokenise to one lower-case word, and trailing punctuation to another."""
        expected = [
            _PLAIN_LETTERS.translate(self._letter_spellings),
            string.punctuation,
        ]
        no_special_conflicts = all(
            text[0] in string.punctuation and text.strip(string.punctuation)
            for text in self._special
        )
        return (
            no_special_conflicts
            and self._words_of(_PLAIN_LETTERS + string.punctuation) == expected
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Encode fragments, with a fast path for Latin-1 words followed by optional punctuation.

        Most fragments qualify. Only their punctuation and the remaining fragments go through ``tokenizers``.
        """
        trimmed = pc.ascii_rtrim(fragments, string.punctuation)
        use_fast_path = pc.and_(
            pc.equal(pc.utf8_ltrim(trimmed, _PLAIN_LETTERS), ""), self._has_plain_words
        )
        words = pc.if_else(use_fast_path, pc.utf8_lower(trimmed), "")
        remainders = pc.if_else(
            use_fast_path, pc.utf8_ltrim(fragments, _PLAIN_LETTERS), fragments
        )
        encoded_parts = pa.concat_arrays(
            [
                _encode_distinct(words, self._encode_plain),
                _encode_distinct(remainders, self._encode_any),
            ]
        )
        interleaved = encoded_parts.take(
            np.arange(len(encoded_parts)).reshape(2, -1).T.ravel()
        )
        return pa.ListArray.from_arrays(interleaved.offsets[::2], interleaved.values)

    def _encode_plain(self, words: list[str]) -> list[list[int]]:
        byte_level_words = " ".join(words).translate(self._letter_spellings).split(" ")
        encodings = self._trie.encode(filter(None, byte_level_words)) | {"": []}
        return [encodings[word] for word in byte_level_words]

    def _encode_any(self, fragments: list[str]) -> list[list[int]]:
        pieces = list(map(self._pieces_of, fragments))
        encodings = {token: [token] for token in self._special.values()}
        encodings |= self._trie.encode(
            set(chain.from_iterable(pieces)) - encodings.keys()
        )
        return [
            [token for piece in fragment for token in encodings[piece]]
            for fragment in pieces
        ]

    def _pieces_of(self, fragment: str) -> list[str | int]:
        """Pre-tokenise a fragment into words, replacing each special token with its id."""
        text, *rest = self._special_pattern.split(fragment)
        pieces = self._words_of(text)
        for special_token, following_text in zip(rest[::2], rest[1::2]):
            pieces += [self._special[special_token], *self._words_of(following_text)]
        return pieces

    def _words_of(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]


def _factorize_sorted(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct texts and each text's index into them, avoiding a large hash table."""
    codes = pc.rank(texts, tiebreaker="dense").to_numpy().astype(np.int32) - 1
    unique_indices = np.empty(codes.max(initial=-1) + 1, np.int32)
    unique_indices[codes] = np.arange(len(texts), dtype=np.int32)
    return texts.take(unique_indices), codes


def _encode_distinct(
    texts: pa.Array, encode_batch: Callable[[list[str]], list[list[int]]]
) -> pa.ListArray:
    """Encode each distinct text once. Sorting lets small tries share prefixes as well as one large trie."""
    uniques, codes = _factorize_sorted(texts)
    release_memory()
    encoded = pa.concat_arrays(
        [
            pa.array(encode_batch(batch.to_pylist()), pa.list_(pa.uint32()))
            for batch in value_slices(uniques)
        ]
    )
    release_memory()
    return encoded.take(codes)


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenise each row's full text and return ``doc_id``, ``token_ids`` and ``n_tokens``.

    Null or empty text has no tokens. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input gives empty output. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (make_struct_array(token_ids=ids) for ids in codec.encode(batches))

    return _encode_with_token_counts(
        docs, arrow_udf(encode_batches, "token_ids binary")(make_valid_utf8("text"))
    )


def decode(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text, which is empty for null or empty ``token_ids``."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            yield from map(codec.decode, value_slices(token_ids))

    return encoded.select(
        "doc_id", arrow_udf(decode_batches, "string")("token_ids").alias("decoded")
    )


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return the output of :func:`encode` plus its ``decoded`` text, for inspecting model input."""

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            make_struct_array(token_ids=ids, decoded=codec.decode(ids))
            for ids in codec.encode(batches)
        )

    return _encode_with_token_counts(
        docs,
        arrow_udf(encode_and_decode, "token_ids binary, decoded string")(
            make_valid_utf8("text")
        ),
    )


def _encode_with_token_counts(docs: DataFrame, encoded_col: Column) -> DataFrame:
    encoded = (
        select_text_columns(docs)
        .select("doc_id", encoded_col.alias("coded"))
        .select("doc_id", "coded.*")
    )
    return encoded.withColumn(
        "n_tokens", (length("token_ids") / np.dtype(_ID_TYPE).itemsize).cast("long")
    )
