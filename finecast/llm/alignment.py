"""Patience alignment of two word sequences."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def patience_align(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[Pair]:
    """Return the (text index, template index) pairs of aligned words, ascending in both indices.

    Words that occur exactly once in each sequence are candidate anchors, and their longest increasing
    subsequence is kept. Each gap between anchors is then aligned in the same way, since a word that
    repeats in the full sequence may be unique within a gap.
    """
    aligned: list[Pair] = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        left, right = gaps.pop()
        gap_anchors = _find_anchors(
            text[left[0] + 1 : right[0]], template[left[1] + 1 : right[1]]
        )
        anchors = [(left[0] + 1 + i, left[1] + 1 + j) for i, j in gap_anchors]
        if anchors:
            aligned += anchors
            gap_bounds = zip([left, *anchors], [*anchors, right])
            gaps += [
                (low, high)
                for low, high in gap_bounds
                if high[0] - low[0] > 1 and high[1] - low[1] > 1
            ]
    return sorted(aligned)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Find a longest subsequence that strictly increases in the second element, using patience sorting."""
    pile_tops: list[int] = []
    piles: list[tuple] = (
        []
    )  # Each pile's top pair and a back pointer to the previous pile's top at insertion time
    for pair in pairs:
        index = bisect_left(pile_tops, pair[1])
        pile_tops[index : index + 1] = [pair[1]]
        piles[index : index + 1] = [(pair, piles[index - 1] if index else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Anchor on words unique in both sequences, falling back to the first occurrences of the rarest shared word."""
    text_counts = Counter(text)
    template_counts = Counter(template)
    indices = {
        word: j
        for j, word in enumerate(template)
        if template_counts[word] == 1 == text_counts[word]
    }
    if indices:
        return longest_increasing_subsequence(
            [(i, indices[word]) for i, word in enumerate(text) if word in indices]
        )
    shared_words = [word for word in template_counts if word in text_counts]
    if not shared_words:
        return []
    rarest_word = min(
        shared_words, key=lambda word: text_counts[word] * template_counts[word]
    )
    return [(text.index(rarest_word), template.index(rarest_word))]
