"""Vectorised word shingling and hashing over Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from plaudit.llm.batches import offsets, find_run_starts, iter_text_chunks

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words, as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and only ASCII letters are lower-cased. A text with fewer than
    ``width`` words produces one shingle. A null text or one with no words produces none.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten().cast(pa.large_binary())
    is_word = pc.greater(pc.binary_length(tokens), 0)
    words = tokens.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
    pad_len = width - 1
    padded = np.zeros(len(text_indices) + pad_len * (len(texts) + 1), np.uint64)
    padded[np.arange(len(text_indices)) + pad_len * text_indices] = vocab_hashes[
        words.indices.to_numpy()
    ]
    hashes = np.zeros(len(padded) - pad_len, np.uint64)
    for shift in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]
    hashes ^= hashes >> np.uint64(32)

    word_counts = np.bincount(text_indices, minlength=len(texts))
    hash_sets = []
    for start, n_words in zip(
        offsets(word_counts + pad_len).tolist(), word_counts.tolist()
    ):
        sorted_hashes = np.sort(
            hashes[start : start + max(n_words - pad_len, min(n_words, 1))].view(
                np.int64
            )
        )
        hash_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return hash_sets


def iter_shingled_chunks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield size-bounded chunks of rows, each with the shingle sets of its ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_chunks(batch["text"]):
            yield batch[row_slice], shingle_sets(batch["text"][row_slice], width)
