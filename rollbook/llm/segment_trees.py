"""Incremental token counting with a segment tree, so edits need not re-encode the whole text.

A byte-pair tokenizer first splits a text into pre-tokens and never merges across them. Under the
split pattern used here, a pre-token always ends where ASCII whitespace follows non-whitespace,
and the text before such a boundary has no effect on the tokens after it. The leaves of the tree
are runs of pre-tokens between these boundaries, so their counts sum to the text's token count.
"""

import re
from collections.abc import Callable
from itertools import zip_longest

# Pre-tokenization pattern for GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A leaf ends at the first boundary after this many characters.
LEAF_CHARS = 256

_LEAF_PATTERN = re.compile(
    rf".{{1,{LEAF_CHARS}}}.*?(?:(?<=\S)(?=[ \t\r\n])|\Z)", re.DOTALL
)

TokenCounter = Callable[[str], int]


class CountedText:
    """A text with segment trees of its character counts (``chars``) and token counts (``tokens``).

    Node 1 is the root, node i has the children 2i and 2i + 1, and the second half of each list
    holds the leaves. Empty leaves provide spare capacity for insertions.
    """

    def __init__(self, text: str, chars: list[int], tokens: list[int]) -> None:
        self.text = text
        self.chars = chars
        self.tokens = tokens

    @classmethod
    def of(cls, text: str, count_tokens: TokenCounter) -> "CountedText":
        """Encode the full text and build its segment trees."""
        return cls(text, *_build_sum_trees(_build_leaves(text, count_tokens)))

    @property
    def n_tokens(self) -> int:
        """The number of tokens in the whole text."""
        return self.tokens[1]

    def replace(
        self, start: int, length: int, replacement: str, count_tokens: TokenCounter
    ) -> int:
        """Replace ``length`` characters at ``start`` and return the re-encoded character count.

        The leaves containing the characters adjacent to the edit are also re-encoded. Both sides
        of the outer boundaries are then unchanged, so those boundaries remain valid.
        """
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        first, region_start = self._leaf_at(max(start - 1, 0))
        last, last_start = self._leaf_at(min(end, len(self.text) - 1))
        region_end = last_start + self.chars[last]
        region = self.text[region_start:start] + replacement + self.text[end:region_end]
        self.text = self.text[:region_start] + region + self.text[region_end:]
        self._put(first, last, _build_leaves(region, count_tokens))
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def _put(self, first: int, last: int, leaves: list[tuple[int, int]]) -> None:
        """Replace a range of leaves and update their ancestors, rebuilding if they do not fit."""
        while last + 1 - first < len(leaves) and self.chars[last + 1 : last + 2] == [0]:
            last += 1
        if last + 1 - first < len(leaves):
            nodes = list(zip(self.chars, self.tokens))
            spliced = nodes[len(nodes) // 2 : first] + leaves + nodes[last + 1 :]
            padded = [slot for leaf in spliced if leaf[0] for slot in (leaf, (0, 0))]
            self.chars, self.tokens = _build_sum_trees(padded)
            return
        for node, leaf in zip_longest(range(first, last + 1), leaves, fillvalue=(0, 0)):
            self.chars[node], self.tokens[node] = leaf
        while first > 1:
            first, last = first // 2, last // 2
            for sums in (self.chars, self.tokens):
                for node in range(first, last + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


def _build_leaves(text: str, count_tokens: TokenCounter) -> list[tuple[int, int]]:
    return [
        (len(segment), count_tokens(segment)) for segment in _LEAF_PATTERN.findall(text)
    ]


def _build_sum_trees(leaves: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [(0, 0)] * width + leaves + [(0, 0)] * (width - len(leaves))
    chars, tokens = map(list, zip(*nodes))
    for sums in (chars, tokens):
        for node in range(width - 1, 0, -1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
    return chars, tokens
