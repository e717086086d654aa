"""Tests for vectorised tokenisation and shingling against a pure Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm.texts import BLOCK_BYTES, blocks, pieces
from lapsewatch.llm.words import Words

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "A", "é", " ", "\n", "\x00", "abcdefgh", "x" * 31]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=16).map(
        lambda fragments: "".join(fragments).encode()
    ),
    min_size=1,
    max_size=5,
)


# The first call loads parts of Arrow, which can exceed the default Hypothesis deadline.
@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_keys_map_one_to_one_to_word_sequences(texts, shingle_size):
    expected = [
        (text_index, tuple(words[start : start + shingle_size]))
        for text_index, words in enumerate(text.lower().split() for text in texts)
        for start in range(max(len(words) - shingle_size + 1, 1) if words else 0)
    ]
    shingles = [shingle for _, shingle in expected]
    words = Words(texts, lower=True)
    for start_indices, keys in (
        words.shingle_ids(shingle_size),
        words.shingle_hashes(shingle_size),
    ):
        assert words.owner[start_indices].tolist() == [
            text_index for text_index, _ in expected
        ]
        assert len(set(keys)) == len(set(shingles)) == len(set(zip(keys, shingles)))


@given(TEXTS)
def test_shingle_hashes_are_independent_of_batching(texts):
    unbatched_hashes = np.concatenate(
        [Words([text]).shingle_hashes(3)[1] for text in texts]
    )
    assert np.array_equal(Words(texts).shingle_hashes(3)[1], unbatched_hashes)


def test_blocks_preserve_text_boundaries_and_order():
    texts = [b"", b"x" * (3 * BLOCK_BYTES), *[b"y" * 999] * 1000, b""]
    batches = list(blocks(pa.array(texts)))
    assert sum(batches, []) == texts and len(batches) > 4
    assert not list(blocks(pa.array([], pa.binary())))


def test_chunking_is_lossless_and_respects_word_and_character_boundaries():
    texts = [
        b"",
        b"seven b\n" * 99_000,
        (" " + "語😀" * 99_000).encode(),
        b"x" * BLOCK_BYTES,
        b"\x80" * 600_000,
    ]
    chunks_by_text = [[] for _ in texts]
    for text_indices, batch in pieces(texts):
        for text_index, chunk in zip(text_indices, batch, strict=True):
            chunks_by_text[text_index].append(chunk)
    assert [b"".join(chunks) for chunks in chunks_by_text] == texts and max(
        map(len, sum(chunks_by_text, []))
    ) == BLOCK_BYTES
    assert [word for chunk in chunks_by_text[1] for word in chunk.split()] == texts[
        1
    ].split()
    assert "".join(chunk.decode() for chunk in chunks_by_text[2]) == texts[2].decode()
    assert len(chunks_by_text[0]) == len(chunks_by_text[3]) == 1
