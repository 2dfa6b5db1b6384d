"""Compact windows: (start, center, end) triples representing all long subsequences that share a min-hash.

In the Cartesian tree of a text's hashes, the root is the minimum hash and its subtrees cover the text to its
left and right. A node represents every subsequence that contains it and lies within its subtree, since it is
their minimum. Subtrees shorter than `min_length` contain no long subsequence, leaving about 2 / `min_length`
nodes per position (Peng, Wang and Deng, "Near-duplicate sequence search at scale", SIGMOD 2023).
"""

import numpy as np

# Break ties between equal hashes by hashed position to keep the tree shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


def compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the start, center and end rows for nodes whose subtrees span at least `min_length` unsigned hashes.

    One tree is built per range in `starts` and `ends`; ranges must be ascending and non-overlapping. Hashes are
    compared by their upper 32 bits. All trees are built together, one level at a time.
    """
    keys = np.append(hashes >> 32 << 32, np.uint64(0))
    keys |= np.arange(len(keys), dtype=np.uint32) * np.uint32(_HASH_MULTIPLIER)
    subtrees = np.stack([starts, ends], axis=1)
    nodes = [np.empty((3, 0), dtype=np.int64)]
    while len(subtrees := subtrees[subtrees[:, 1] - subtrees[:, 0] >= min_length]):
        min_keys = np.minimum.reduceat(keys, subtrees[::-1].ravel())[-2::-2]
        centers = (
            min_keys.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        ).astype(np.int64)
        nodes.append(np.stack([subtrees[:, 0], centers, subtrees[:, 1]]))
        subtrees = np.stack(
            [subtrees[:, 0], centers, centers + 1, subtrees[:, 1]], axis=1
        ).reshape(-1, 2)
    return np.concatenate(nodes, axis=1)
