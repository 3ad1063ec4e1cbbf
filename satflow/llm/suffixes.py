"""Deep-shallow sorting of suffixes: radix words first, blind tries for what stays tied."""

from __future__ import annotations

import numpy as np

#: Bytes compared by sorting; suffixes equal beyond them go to a blind trie.
SHALLOW = 32


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one big-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for bits in (8, 16, 32):
        step = bits // 8
        padded = (padded[:-step] << np.uint64(bits)) | padded[step:]
    return padded[:len(data)]


class BlindTrie:
    """Sorts suffixes with a long common prefix.

    Inner nodes store only where their suffixes first differ.  A search follows
    those places blindly to some leaf, and one comparison with the suffix found
    there tells where the new one belongs, so no byte is read twice.
    """

    def __init__(self):
        self.root = None

    def add(self, suffix: bytes, name: int) -> None:
        node = self.root
        if node is None:
            self.root = (None, suffix, [name])
            return
        while node[0] is not None:
            node = node[1].get(suffix[node[0]]) or next(iter(node[1].values()))
        other = node[1]
        if other == suffix:
            node[2].append(name)
            return
        gap = int.from_bytes(other, "big") ^ int.from_bytes(suffix, "big")
        at = len(suffix) - (gap.bit_length() + 7) // 8
        above, node = None, self.root
        while node[0] is not None and node[0] < at:
            above, node = node, node[1][suffix[node[0]]]
        leaf = (None, suffix, [name])
        if node[0] == at:
            node[1][suffix[at]] = leaf
            return
        joined = (at, {other[at]: node, suffix[at]: leaf})
        if above is None:
            self.root = joined
        else:
            above[1][suffix[above[0]]] = joined

    def groups(self):
        """Names of equal suffixes together, in the order of the suffixes."""
        stack = [self.root] if self.root else []
        while stack:
            node = stack.pop()
            if node[0] is None:
                yield node[2]
            else:
                stack += [node[1][c] for c in sorted(node[1], reverse=True)]


def sort_suffixes(data: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the ``width``-byte suffixes from ``starts``, and the rank of each in that order.

    Equal suffixes have equal ranks.  Each round sorts the groups still tied by
    their next eight bytes, as multikey quicksort does with single characters,
    until ``SHALLOW`` bytes are compared.  What is tied then mostly shares much
    more, and goes through a blind trie.  ``width`` is over ``SHALLOW``.
    """
    words = _words(data)
    order = np.arange(len(starts))
    rank = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    for depth in range(0, SHALLOW, 8):
        if not len(tied):
            break
        group, key = rank[tied], words[starts[order[tied]] + depth]
        by = np.lexsort((key, group))
        order[tied] = order[tied[by]]
        group, key = group[by], key[by]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (key[1:] != key[:-1])])
        # A group's rank is the place of its first suffix in the order.
        rank[tied] = tied[new][np.cumsum(new) - 1]
        sizes = np.diff(np.concatenate([np.flatnonzero(new), [len(new)]]))
        tied = tied[np.repeat(sizes > 1, sizes)]
    if len(tied):
        text, at = data.tobytes(), starts[order[tied]].tolist()
        names, group = order[tied].tolist(), rank[tied].tolist()
        sorted_names, ranks = [], []
        trie, first = BlindTrie(), group[0]
        for place, name, own in zip([*at, 0], [*names, 0], [*group, -1]):
            if own != first:
                for equal in trie.groups():
                    ranks += [first] * len(equal)
                    first += len(equal)
                    sorted_names += equal
                trie, first = BlindTrie(), own
            if own >= 0:
                trie.add(text[place:place + width], name)
        order[tied], rank[tied] = sorted_names, ranks
    return order, rank
