"""SuperMinHash signatures (Ertl, 2017) of shingle sets, and their LSH band keys.

Each element permutes the signature's slots and generates a candidate value in [j, j + 1) for the slot at rank j. Each
slot keeps the minimum. As in MinHash, two sets match in a slot with a probability equal to their Jaccard similarity.
An element that sets one slot's minimum is less likely to set another's, which reduces the variance by up to half.
"""

from itertools import pairwise

import numpy as np

from lapsewatch.llm.words import GOLDEN_GAMMA, Words, mix64

EMPTY_SLOT = np.iinfo(np.uint64).max


def hash_shingles(
    texts: list[bytes], shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of each text's lowercased word shingles, and the text index of each hash."""
    words = Words(texts, lower=True)
    shingle_starts, hashes = words.shingle_hashes(shingle_size)
    text_indices = words.owner[shingle_starts]
    for start, end in pairwise(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
    ):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return hashes[is_first], text_indices[is_first]


def compute_signatures(
    elements: np.ndarray, set_indices: np.ndarray, num_sets: int, num_slots: int
) -> np.ndarray:
    """Compute ``num_slots`` signature values per set, each a rank in the upper 32 bits and a fraction in the lower.

    Each Fisher-Yates step is vectorised across all elements. A set terminates early once all its slots are filled,
    since no later rank can produce a smaller value; a large set therefore stops after the first step.
    """
    signatures = np.full((num_sets, num_slots), EMPTY_SLOT)
    rank_seeds = np.arange(1, num_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA

    def generate_candidates(rank: int) -> tuple[np.ndarray, np.ndarray]:
        bits = mix64(elements + rank_seeds[rank])
        return (
            rank + ((bits >> 32) * (num_slots - rank) >> 32).view(np.int64),
            bits & 0xFFFFFFFF | rank << 32,
        )

    def update_signatures(slot_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        np.minimum.at(
            signatures.ravel(), set_indices * num_slots + slot_indices, values
        )
        return (signatures.max(axis=1) == EMPTY_SLOT)[set_indices]

    # The first step needs no stored permutation, so allocate one only for elements that remain active.
    swap_indices, values = generate_candidates(0)
    is_active = update_signatures(swap_indices, values)
    elements, set_indices = elements[is_active], set_indices[is_active]
    permutations = np.tile(np.arange(num_slots, dtype=np.uint16), len(elements))
    row_offsets = np.arange(len(elements)) * num_slots
    permutations[row_offsets + swap_indices[is_active]] = 0
    for rank in range(1, num_slots):
        if not len(elements):
            break
        swap_indices, values = generate_candidates(rank)
        slot_indices = permutations[row_offsets + swap_indices]
        permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        is_active = update_signatures(slot_indices, values)
        elements, set_indices, row_offsets = (
            elements[is_active],
            set_indices[is_active],
            row_offsets[is_active],
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute a 64-bit key per band of each signature, salted by slot position to avoid collisions across bands."""
    slot_hashes = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (
        slot_hashes.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
    )
