"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task.

Multikey quicksort is fast when strings differ early but slow when they share long prefixes, so it sorts only to a
shallow depth. Groups still tied at that depth are sorted with a blind trie, which needs one full comparison per string.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fareloom.llm.batches import counts_to_offsets, ragged_indices

SHALLOW_DEPTH = 32


class _TrieNode(NamedTuple):
    """Internal node for strings that share their first ``depth`` bytes.

    Children are keyed by the byte at ``depth``. A leaf is a list of the indices of equal strings.
    """

    depth: int
    children: dict[int, _TrieNode | list[int]]


def suffix_array(
    suffixes: np.ndarray, shallow_depth: int = SHALLOW_DEPTH
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix. Its width and ``shallow_depth`` must both be multiples of 8.

    Returns the sorted row indices and the length of each row's longest common prefix (LCP) with the previous one.
    """
    width = suffixes.shape[1]
    order, tied_groups = multikey_quicksort(
        np.ascontiguousarray(suffixes[:, :shallow_depth]).view(">u8").astype(np.uint64)
    )
    packed = suffixes[order].tobytes()
    for start, size in tied_groups:
        group = packed[start * width : (start + size) * width]
        if group[width:] != group[:-width]:
            strings = [
                group[offset : offset + width] for offset in range(0, len(group), width)
            ]
            order[start : start + size] = order[start : start + size][
                blind_trie_order(strings)
            ]
    sorted_suffixes = suffixes[order]
    mismatches = sorted_suffixes[1:] != sorted_suffixes[:-1]
    return order, np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    )


def multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Sort the rows of a matrix with multikey quicksort (Bentley and Sedgewick, 1997).

    Each pass partitions all unsorted groups three ways around a pivot. Only the equal partition advances to the next
    key. Returns the sorted row indices and the start and size of each tied group.
    """
    order = np.arange(len(keys))
    tied_groups = []
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    while len(starts):
        group_ids, offsets = ragged_indices(sizes)
        positions = starts[group_ids] + offsets
        key = keys[order[positions], depths[group_ids]]
        pivot = key[counts_to_offsets(sizes)[:-1] + rng.integers(sizes)][group_ids]
        partition_ids = 3 * group_ids + (key >= pivot) + (key > pivot)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]

        counts = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + counts.cumsum(axis=1) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
        is_tied = (sizes > 1) & (depths == keys.shape[1])
        is_unsorted = (sizes > 1) & (depths < keys.shape[1])
        tied_groups += zip(starts[is_tied].tolist(), sizes[is_tied].tolist())
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
    return order, tied_groups


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """Return the indices that sort a list of equal-length strings.

    Each insertion descends the trie using only the branching bytes. The leaf it reaches has the longest common prefix
    with the new string, so a single comparison with that leaf gives the depth at which to branch.
    """
    root: dict[int, _TrieNode | list[int]] = {0: [0]}
    for index, string in enumerate(strings[1:], 1):
        node = root[0]
        while isinstance(node, _TrieNode):
            node = node.children.get(string[node.depth]) or next(
                iter(node.children.values())
            )
        closest = strings[node[0]]
        if closest == string:
            node.append(index)
            continue
        diff_bits = int.from_bytes(string, "big") ^ int.from_bytes(closest, "big")
        depth = len(string) - (diff_bits.bit_length() + 7) // 8
        siblings, byte = root, 0
        while isinstance(node := siblings[byte], _TrieNode) and node.depth < depth:
            siblings, byte = node.children, string[node.depth]
        if not (isinstance(node, _TrieNode) and node.depth == depth):
            node = siblings[byte] = _TrieNode(depth, {closest[depth]: node})
        node.children[string[depth]] = [index]

    order, stack = [], [root[0]]
    while stack:
        node = stack.pop()
        if isinstance(node, _TrieNode):
            stack += [
                node.children[byte] for byte in sorted(node.children, reverse=True)
            ]
        else:
            order += node
    return order
