import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from plaudit.llm.corpus import read_corpus_table
from plaudit.llm.queries import PIECE_MODEL, encoded_documents
from plaudit.llm.sentence_pieces import SentencePieceCodec, _Segmenter
from tests.llm.corpora import collect_by_id, documents, prose, with_conflicting_columns
from tests.rows import make_df


@pytest.fixture(scope="module")
def bpe():
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def unigram(bpe):
    """Build a unigram model from the BPE pieces: random log probabilities, no byte fallback, collapsed whitespace."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(bpe)
    rng = random.Random(0)
    del proto.pieces[3:259]
    for piece in proto.pieces[3:]:
        piece.score = -rng.randint(64, 1024) / 64
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        proto.trainer_spec.UNIGRAM,
        False,
    )
    proto.normalizer_spec.remove_extra_whitespaces = True
    return proto.SerializeToString()


def generate_edge_case_texts():
    rng = random.Random(1)
    parts = [*"aeinrst ", " ", "   ", " " * 17, "\n", "\r\n", "\t", "▁"]
    parts += ["é", "ß", "梦", "🦩", "ла", "...", "==", "the", "<s>", "\0", "1"]
    return [
        "",
        " ",
        "a" * 3000,
        "=" * 500,
        *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)),
    ]


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_encode_and_decode_match_sentencepiece(spark, request, kind):
    model = request.getfixturevalue(kind)
    codec = SentencePieceCodec(spark, model)
    reference = SentencePieceProcessor(model_proto=model)
    encoded = documents(spark, generate_edge_case_texts()).select(
        "text", codec.encode("text").alias("ids")
    )
    for text, ids, decoded in encoded.withColumn(
        "decoded", codec.decode("ids")
    ).collect():
        assert ids == reference.encode(text), text
        assert decoded == reference.decode(ids), text


def test_corpus_matches_sentencepiece_and_round_trips(spark, archive, bpe):
    reference = SentencePieceProcessor(model_proto=bpe)
    encoded = collect_by_id(encoded_documents(spark, archive))
    for row in read_corpus_table(spark, archive, "documents").collect():
        ids = reference.encode(row.text)
        assert tuple(encoded[row.doc_id]) == (row.doc_id, ids, len(ids), True)


def test_common_prefix_is_scored_once(bpe, monkeypatch):
    segmenter, calls = _Segmenter(bpe), []
    original_step = segmenter._bpe_step
    monkeypatch.setattr(
        segmenter, "_bpe_step", lambda *args: calls.append(args) or original_step(*args)
    )
    words = [" transform", " transformer", " transit", " trans"]
    assert [word for word, _ in segmenter.walk(words)] == sorted(words)
    assert len(calls) == len(
        {word[:length] for word in words for length in range(1, len(word) + 1)}
    )


def test_edge_case_rows(spark, bpe):
    codec = SentencePieceCodec(spark, bpe)
    long_text = (prose(1, 1000) + "\n") * 700
    docs = with_conflicting_columns(
        documents(
            spark, [(0, None), (1, long_text), (None, ""), (2, "a b"), (2, "a b")]
        )
    )
    encoded = docs.coalesce(1).withColumn("token_ids", codec.encode("text"))
    result = encoded.select(
        F.slice("token_ids", 1, 2), codec.decode("token_ids").eqNullSafe(F.col("text"))
    ).collect()
    assert [ids for ids, _ in result[:1] + result[2:]] == [
        None,
        [],
        [264, 287],
        [264, 287],
    ]
    assert all(round_trips for _, round_trips in result)
    assert (
        documents(spark, []).select(codec.decode(codec.encode("text"))).collect() == []
    )


def test_decode_handles_control_and_invalid_ids(spark, bpe):
    ids = make_df(
        spark, [([1, 264, None, -1, 32_000, 2],), ([3 + 0xFF],)], "ids array<int>"
    )
    assert [
        text
        for (text,) in ids.select(
            SentencePieceCodec(spark, bpe).decode("ids")
        ).collect()
    ] == ["a", "�"]


def test_rejects_pieces_that_span_words(spark, bpe):
    proto = sentencepiece_model_pb2.ModelProto.FromString(bpe)
    proto.pieces.add(piece="of▁the")
    with pytest.raises(ValueError, match="span words"):
        SentencePieceCodec(spark, proto.SerializeToString())
