"""Batch byte-pair encoding by traversing a trie of the input words.

Removing the last token of an encoding gives the encoding of the remaining prefix. A word's encoding is
therefore determined by the last token of each of its prefixes, which depends only on that prefix: it is
the unique token that ends the prefix and would not have merged with the preceding token. Each prefix
is a single trie node, so this is computed once for all words that share it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

# If the vocabulary has an end-of-word suffix, this offset moves a word's last character past the byte alphabet.
_WORD_END_SHIFT = 0x1000
# Sentinel key under which a terminal trie node stores its word.
_WORD = ""
_NO_TOKEN = -1
_MAX_CACHED_PAIRS = 300_000


class _PairCompatibilityCache(dict):
    """Cache of whether a token pair's concatenated text encodes back to the same two tokens."""

    def __init__(self, symbols: Iterable[int]):
        self.ranks: dict[tuple[int, int], int] = {}
        self.origins = {token: (-1, token, token) for token in symbols}

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) == _MAX_CACHED_PAIRS:
            self.clear()
        is_compatible = self[pair] = self.stay_apart(*pair)
        return is_compatible

    def add_merge(self, left: int, right: int, token: int) -> None:
        if (
            left not in self.origins
            or right not in self.origins
            or token in self.origins
        ):
            raise ValueError(
                "Each token must come from one merge of tokens that were made before it"
            )
        rank = self.ranks[left, right] = len(self.ranks)
        self.origins[token] = (rank, left, right)

    def stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge applies across the boundary between the two tokens.

        Undoes their merges in reverse rank order, checking whether the subtokens at the boundary
        would have merged first. Ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self.ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_inner = self.origins[left]
            right_rank, right_inner, _ = self.origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_inner, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_inner, right_rank + 1
            else:
                return True
        return False


class MergeTrie:
    """A BPE encoder for words in the vocabulary's byte-level alphabet, one character per byte."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        end_of_word_suffix: str | None,
    ):
        self._shift = _WORD_END_SHIFT if end_of_word_suffix else 0
        token_texts = {
            token: text for text, token in vocabulary.items() if len(text) == 1
        }
        if end_of_word_suffix:
            token_texts |= {
                vocabulary[text + end_of_word_suffix]: self._spelled(text)
                for text in token_texts.values()
            }
        self._neighbours = _PairCompatibilityCache(token_texts)
        for left_text, right_text in merges:
            left, right, token = (
                vocabulary[left_text],
                vocabulary[right_text],
                vocabulary[left_text + right_text],
            )
            # A token is unreachable if an earlier merge would have combined its parts differently.
            if (
                left in token_texts
                and right in token_texts
                and self._neighbours.stay_apart(left, right)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
            self._neighbours.add_merge(left, right, token)
        prefixes = {
            text[:end]: _NO_TOKEN
            for text in token_texts.values()
            for end in range(len(text))
        }
        self._tokens = prefixes | {text: token for token, text in token_texts.items()}

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids of each distinct word. Words must be non-empty."""
        tokens = self._tokens
        is_compatible = self._neighbours
        encodings = {}
        # For each prefix on the path from the root: its last token and the depth at which that token starts.
        path = [(_NO_TOKEN, 0)]
        stack = [
            (node, character, 1) for character, node in self._trie_of(words).items()
        ]
        while stack:
            node, suffix, depth = stack.pop()
            # Pass only the longest suffix that could still extend to a token on to child nodes.
            while suffix not in tokens:
                suffix = suffix[1:]
            for start in range(depth - len(suffix), depth):
                token = tokens.get(suffix[start - depth :], _NO_TOKEN)
                if token != _NO_TOKEN and (
                    start == 0 or is_compatible[path[start][0], token]
                ):
                    break
            else:
                raise ValueError("A word has a character that the vocabulary lacks")
            path[depth:] = [(token, start)]
            for character, child in node.items():
                if character == _WORD:
                    encodings[child] = _backtrack_tokens(path)
                else:
                    stack.append((child, suffix + character, depth + 1))
        return encodings

    def _trie_of(self, words: Iterable[str]) -> dict:
        root: dict = {}
        for word in words:
            node = root
            for character in self._spelled(word):
                if character not in node:
                    node[character] = {}
                node = node[character]
            node[_WORD] = word
        return root

    def _spelled(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._shift)


def _backtrack_tokens(path: list[tuple[int, int]]) -> list[int]:
    tokens, depth = [], len(path) - 1
    while depth:
        token, depth = path[depth]
        tokens.append(token)
    return tokens[::-1]
