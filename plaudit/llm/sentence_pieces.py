"""SentencePiece encoding and decoding, using a Viterbi search that reuses work across common prefixes.

No piece crosses a word boundary, so each distinct word is segmented once. Processing the words in sorted
order is equivalent to a depth-first traversal of their trie. The forward pass keeps one lattice entry per
character of the current word, and only computes the entries past its common prefix with the previous word.

A unigram model scores a path by the log probabilities of its pieces. BPE scores are merge ranks, so
maximising their sum would not reproduce the model's segmentation. However, a sequence is the BPE
encoding if and only if every adjacent pair of pieces encodes to itself (Berglund and van der Merwe,
2023). For BPE, a transition therefore scores 0 if it forms such a pair and is disallowed otherwise,
which leaves the model's segmentation as the only valid path.

Encoding runs on Arrow batches within each task, and decoding uses Spark SQL. Neither requires a shuffle.
"""

from __future__ import annotations

import math
from array import array
from pathlib import Path
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from plaudit.llm.batches import limit_arrow_batch_size, offsets, iter_text_chunks
from plaudit.llm.corpus import column

# SentencePiece's whitespace marker. Internally, words and pieces use a plain space instead, which is one byte.
SPACE_MARKER = "▁"

# Penalty that SentencePiece subtracts from the minimum piece score for an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0

# Limits on the per-task caches kept between chunks: bytes of words and their ids, and number of piece pairs.
_MAX_CACHE_BYTES = 8 * 2**20
_MAX_CACHED_PAIRS = 300_000

# Combines two ids into one cache key. A prime larger than any vocabulary, so keys are well distributed in a dict.
_PAIR_HASH_BASE = 16_777_259


def _parse_model_proto(model_bytes: bytes):
    return sentencepiece_model_pb2.ModelProto.FromString(model_bytes)


class _Segmenter:
    """Per-task encoder that caches the words it has already segmented."""

    def __init__(self, model_bytes: bytes) -> None:
        proto = _parse_model_proto(model_bytes)
        vocab = list(enumerate(proto.pieces))
        normal_pieces = [
            (entry.piece.replace(SPACE_MARKER, " "), piece_id, entry.score)
            for piece_id, entry in vocab
            if entry.type == entry.NORMAL
        ]
        self.ids = {piece: piece_id for piece, piece_id, _ in normal_pieces}
        self.scores = {piece: score for piece, _, score in normal_pieces}
        self.byte_ids = {
            int(entry.piece[3:5], 16): piece_id
            for piece_id, entry in vocab
            if entry.type == entry.BYTE
        }
        self.unknown_id = next(
            piece_id for piece_id, entry in vocab if entry.type == entry.UNKNOWN
        )
        self.unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self.prefixes = {
            piece[:length] for piece in self.ids for length in range(len(piece) + 1)
        }
        self.cuts_lines = bool(self.byte_ids) and not any(
            "\n" in piece for piece in self.ids
        )
        self.is_bpe = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        normalizer_spec = proto.normalizer_spec
        needs_normalizer = (
            normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
        )
        self.normalizer = (
            SentencePieceProcessor(model_proto=model_bytes)
            if needs_normalizer
            else None
        )
        self.lead = " " if normalizer_spec.add_dummy_prefix else ""
        self.words = pa.array([], pa.large_string())
        self.word_ids = pa.array([], pa.list_(pa.int32()))
        self.neighbours: dict[int, bool] = {}

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE encodes ``left + right`` as exactly those pieces. ``left`` may be empty."""
        symbols = list(left + right)
        get_score = self.scores.get
        while len(symbols) > 1:
            merge_scores = [
                get_score(first + second, -math.inf)
                for first, second in zip(symbols, symbols[1:])
            ]
            best_score = max(merge_scores)
            if best_score == -math.inf:
                break
            i = merge_scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([left, right] if left else [right])

    def _bpe_step(self, suffix: str, lattice: list) -> tuple[float, str, str]:
        """Find the unique piece ending at this position that forms a valid BPE pair with the preceding piece."""
        piece, ids = suffix, self.ids
        while len(piece) > 1:
            if piece in ids:
                prev_piece = lattice[-len(piece)][1]
                pair_key = ids.get(prev_piece, -1) * _PAIR_HASH_BASE + ids[piece]
                is_valid_pair = self.neighbours.get(pair_key)
                if is_valid_pair is None:
                    is_valid_pair = self.neighbours[pair_key] = self._stay_apart(
                        prev_piece if prev_piece in ids else "", piece
                    )
                if is_valid_pair:
                    break
            piece = piece[1:]
        return 0.0, piece, suffix

    def _unigram_step(self, suffix: str, lattice: list) -> tuple[float, str, str]:
        """Find the best piece ending at this position. As in SentencePiece, sums are float32 and ties go to the longest."""
        best_score, best_piece = -math.inf, suffix[-1]
        for length in range(len(suffix), 0, -1):
            score = self.scores.get(
                suffix[-length:], self.unknown_score if length == 1 else -math.inf
            )
            score = float(np.float32(lattice[-length][0] + score))
            if score > best_score:
                best_score, best_piece = score, suffix[-length:]
        return best_score, best_piece, suffix

    def walk(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each word with its packed token ids, in depth-first trie order.

        ``lattice[n]`` holds the state after the first ``n`` characters: the forward score, the last piece,
        and the longest suffix that is a prefix of some piece, which bounds the search at the next character.
        """
        step = self._bpe_step if self.is_bpe else self._unigram_step
        prefixes = self.prefixes
        lattice, prev_word = [(0.0, "", "")], ""
        for word in sorted(words):
            common_prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                common_prefix_len += 1
            del lattice[common_prefix_len + 1 :]
            suffix = lattice[-1][2]
            for char in word[common_prefix_len:]:
                suffix += char
                while suffix not in prefixes and len(suffix) > 1:
                    suffix = suffix[1:]
                lattice.append(step(suffix, lattice))
            prev_word = word
            yield word, self._trace_back(lattice)

    def _trace_back(self, lattice: list) -> bytes:
        ids, end = array("i"), len(lattice) - 1
        while end:
            piece = lattice[end][1]
            end -= len(piece)
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids.extend(self.byte_ids[byte] for byte in reversed(piece.encode()))
            elif not ids or ids[-1] != self.unknown_id:
                ids.append(self.unknown_id)
        return ids[::-1].tobytes()

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split the texts. Return the words, with leading spaces, and each text's offset into them."""
        normalized = [
            (text or b"").decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        normalized = [
            (
                self.normalizer.normalize(text)
                if self.normalizer
                else text and self.lead + text
            )
            for text in normalized
        ]
        encoded = [text.replace(SPACE_MARKER, " ").encode() for text in normalized]
        buffer = b"".join(encoded)
        text_offsets = offsets([len(text) for text in encoded])
        byte_values = np.frombuffer(buffer, np.uint8)
        is_space = byte_values == ord(" ")
        is_word_start = np.zeros(len(byte_values) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        if self.cuts_lines:
            newline_positions = np.flatnonzero(byte_values == ord("\n"))
            is_word_start[newline_positions] = is_word_start[newline_positions + 1] = (
                True
            )
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(buffer)
        )
        return words, np.searchsorted(word_offsets, text_offsets)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, or null for a null text."""
        if len(self.neighbours) > _MAX_CACHED_PAIRS:
            self.neighbours.clear()
        # When the cache is full, evict the newer half, since frequent words tend to be seen first.
        n_cached = len(self.words) // (
            2 if self.words.nbytes + self.word_ids.nbytes > _MAX_CACHE_BYTES else 1
        )
        words, first_word_indices = self._marked_words(texts)
        dict_encoded = pa.concat_arrays(
            [self.words[:n_cached], words]
        ).dictionary_encode()
        new_words = (
            dict_encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        packed_ids = list(map(dict(self.walk(new_words)).get, new_words))
        id_offsets = offsets(
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        ).astype(np.int32)
        new_ids = pa.ListArray.from_arrays(
            id_offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )
        self.words, self.word_ids = dict_encoded.dictionary, pa.concat_arrays(
            [self.word_ids[:n_cached], new_ids]
        )
        ids_per_word = self.word_ids.take(dict_encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(first_word_indices),
            ids_per_word.values,
            mask=pc.is_null(texts),
        )


class SentencePieceCodec:
    """Encodes and decodes columns with a unigram or BPE model, producing the same ids as SentencePiece.

    Both operations are row-wise column expressions: duplicate rows get identical results, empty input
    produces empty output, and other columns are ignored.
    """

    def __init__(self, spark: SparkSession, model_bytes: bytes) -> None:
        proto = _parse_model_proto(model_bytes)
        trainer_spec = proto.trainer_spec
        if trainer_spec.model_type not in (trainer_spec.UNIGRAM, trainer_spec.BPE):
            raise ValueError("only unigram and BPE models are supported")
        has_multiword_pieces = any(
            SPACE_MARKER in entry.piece.lstrip(SPACE_MARKER) for entry in proto.pieces
        )
        if has_multiword_pieces or any(
            entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in proto.pieces
        ):
            raise ValueError(
                "user-defined pieces, unused pieces and pieces that span words are not supported"
            )
        limit_arrow_batch_size(spark)
        self._proto = proto
        self._model = spark.sparkContext.broadcast(model_bytes)

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> SentencePieceCodec:
        """Load a ``.model`` file. The file only needs to exist on the driver."""
        return cls(spark, Path(path).read_bytes())

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without BOS or EOS. Empty text gives an empty array, and null gives null."""
        broadcast_model = self._model

        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            segmenter = None
            for texts in batches:
                segmenter = segmenter or _Segmenter(broadcast_model.value)
                for row_slice in iter_text_chunks(texts):
                    yield segmenter.encode(texts[row_slice])
                    pa.default_memory_pool().release_unused()

        return F.arrow_udf(encode_pieces, "array<int>")(column(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array gives null.

        Decoding inverts encoding up to the model's normalisation, which treats ``▁`` as a space.
        Control pieces, null ids and out-of-vocabulary ids are skipped, and invalid UTF-8 bytes are
        replaced with U+FFFD.
        """
        proto = self._proto

        def piece_to_hex(entry) -> str:
            if entry.type == entry.BYTE:
                return entry.piece[3:5]
            surface = {
                entry.CONTROL: "",
                entry.UNKNOWN: proto.trainer_spec.unk_surface,
            }.get(entry.type, entry.piece)
            return (
                "-_"
                if surface == SPACE_MARKER
                else "_".join(
                    part.encode().hex() for part in surface.split(SPACE_MARKER)
                )
            )

        # Hex-encode pieces, since a single byte piece may be invalid UTF-8. "_" is a space marker and "-_" a standalone one.
        hex_vocab = F.split(F.lit(",".join(map(piece_to_hex, proto.pieces))), ",")
        hex_text = F.array_join(
            F.transform(column(ids), lambda token_id: F.get(hex_vocab, token_id)), ""
        )
        if proto.normalizer_spec.remove_extra_whitespaces:
            hex_text = F.regexp_replace(hex_text, "^(?:-_)*+_?", "")
        elif proto.normalizer_spec.add_dummy_prefix:
            hex_text = F.regexp_replace(hex_text, "^-?_", "")
        hex_text = F.replace(F.replace(hex_text, F.lit("-")), F.lit("_"), F.lit("20"))
        return F.make_valid_utf8(F.unhex(hex_text).cast("string"))
