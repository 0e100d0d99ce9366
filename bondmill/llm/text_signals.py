"""Per-document text statistics used as inputs to the quality rules."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bondmill.llm.arrays import (
    duplicate_mask,
    distinct_mask,
    lengths_to_segment_ids,
    run_start_mask,
    hash_with_tags,
)
from bondmill.llm.batches import make_text_udf, make_struct_array, select_text_columns
from bondmill.llm.words import WHITE_SPACE, Words, byte_lookup_table

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that the text has twice or more",
    "n_lines": "lines with a word",
    "n_letters": "ASCII letters and all characters beyond ASCII",
    "n_capitals": "ASCII capitals",
    "n_digits": "ASCII digits",
    "n_exclamations": "exclamation and question marks",
    "n_plain_words": "words that begin with a letter and end in one, or in one and a punctuation mark",
    "n_short_words": "plain lower-case words of up to three bytes, as function words are",
    "n_sentences": "plain words that end in a full stop, an exclamation mark or a question mark",
    "n_distinct_words": "different words",
    "n_echoes": "words that equal the word before",
}
REPEAT_WINDOW = 5

OTHER, SPACE, CONTINUATION, SMALL, CAPITAL, DIGIT, SYMBOL, EXCLAMATION = range(8)
N_BYTE_CLASSES = 8
# Maps each UTF-8 byte to its class. The leading byte of a non-ASCII character counts as lowercase.
BYTE_CLASSES = np.select(
    [
        byte_lookup_table(WHITE_SPACE),
        byte_lookup_table(bytes(range(0x80, 0xC0))),
        byte_lookup_table(string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100))),
        byte_lookup_table(string.ascii_uppercase.encode()),
        byte_lookup_table(string.digits.encode()),
        byte_lookup_table(b"#*$%&|<>"),
        byte_lookup_table(b"!?"),
    ],
    [SPACE, CONTINUATION, SMALL, CAPITAL, DIGIT, SYMBOL, EXCLAMATION],
    OTHER,
).astype(np.uint8)
_IN_LETTER = np.isin(BYTE_CLASSES, [CONTINUATION, SMALL, CAPITAL])
_PUNCTUATION = byte_lookup_table(b".,;:!?")
_SENTENCE_END = byte_lookup_table(b".!?")


def text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``SIGNALS`` for each row's full text. Null text is treated as empty."""
    signals_udf = make_text_udf(
        _compute_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )
    return (
        select_text_columns(docs)
        .select("doc_id", signals_udf("text").alias("signals"))
        .select("doc_id", "signals.*")
    )


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    signals = (
        _character_signals(words)
        | _word_signals(words)
        | _repetition_signals(words)
        | _line_signals(words)
    )
    return make_struct_array(**{name: signals[name] for name in SIGNALS})


def _character_signals(words: Words) -> dict[str, np.ndarray]:
    sizes = np.diff(words.text_offsets)
    bins = lengths_to_segment_ids(sizes) * N_BYTE_CLASSES + BYTE_CLASSES.take(
        words.bytes
    )
    class_counts = (
        np.bincount(bins, minlength=len(sizes) * N_BYTE_CLASSES)
        .reshape(-1, N_BYTE_CLASSES)
        .T
    )
    return {
        "word_chars": sizes - class_counts[SPACE] - class_counts[CONTINUATION],
        "n_symbols": class_counts[SYMBOL],
        "n_letters": class_counts[SMALL] + class_counts[CAPITAL],
        "n_capitals": class_counts[CAPITAL],
        "n_digits": class_counts[DIGIT],
        "n_exclamations": class_counts[EXCLAMATION],
    }


def _word_signals(words: Words) -> dict[str, np.ndarray]:
    first, last, second_last = (
        words.bytes[idx] for idx in (words.starts, words.ends - 1, words.ends - 2)
    )
    is_plain = _IN_LETTER[first] & (
        _IN_LETTER[last] | _PUNCTUATION[last] & _IN_LETTER[second_last]
    )
    is_short = (BYTE_CLASSES[first] == SMALL) & (words.ends - words.starts <= 3)
    return {
        "n_words": words.counts,
        "n_plain_words": words.count(is_plain),
        "n_short_words": words.count(is_plain & is_short),
        "n_sentences": words.count(is_plain & _SENTENCE_END[last]),
    }


def _repetition_signals(words: Words) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    starts, ngram_hashes = words.windows(hashes, REPEAT_WINDOW)
    repeat_starts = starts[
        duplicate_mask(hash_with_tags(ngram_hashes, words.owners[starts]))
    ]
    in_repeat = np.zeros(len(hashes), bool)
    in_repeat[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    text_word_keys = hash_with_tags(hashes, words.owners)
    return {
        "n_repeat_words": words.count(in_repeat),
        "n_distinct_words": words.count(distinct_mask(text_word_keys)),
        "n_echoes": words.count(~run_start_mask(text_word_keys)),
    }


def _line_signals(words: Words) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.bytes == ord("\n"))
    starts = np.append(0, ends + 1)[:-1]
    first_words = np.searchsorted(words.starts, starts)
    has_words = first_words < np.searchsorted(words.starts, ends)
    first_words = first_words[has_words]
    line_keys = hash_with_tags(
        words.hash_ranges(starts[has_words], ends[has_words]), words.owners[first_words]
    )
    return {
        "n_lines": words.count(first_words),
        "n_dup_lines": words.count(first_words[~distinct_mask(line_keys)]),
    }
