"""Tests that lattice-encoded token IDs and decoded texts match the SentencePiece library."""

import random
import struct
from itertools import product

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from draftlens.llm import sentence_pieces
from draftlens.llm.corpus import get_tokenizer_path
from draftlens.llm.piece_model import PieceModel
from tests.builders import rows_of
from tests.llm.builders import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_tokenizer_path("piece_bpe_32k.model"))


def assert_matches_sentencepiece(spark, model, texts, **options):
    tokenizer = SentencePieceProcessor(model_proto=model.serialized)
    encoded_df = sentence_pieces.encode(
        documents(spark, enumerate(texts)), model, **options
    )
    results = rows_of(
        encoded_df.withColumn("text", sentence_pieces.decode("ids", model))
    )
    for text, (_, ids, decoded) in zip(texts, results, strict=True):
        assert ids == tokenizer.encode(text or "")
        assert decoded == tokenizer.decode(ids)
    return [decoded for *_, decoded in results]


def test_bpe_ids_match_sentencepiece_and_round_trip(spark, model):
    rng = random.Random(1)
    pieces = [piece.decode() for piece in model.pieces["piece"].to_pylist()]
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s> <unk> <0x41>",
        "if (x) {\r\n\treturn;\r\n}",
        "𓀀𓀁a𓀂",
        "a" * 100_000,
        "=" * 999,
    ]
    texts += [" " * n_spaces + "x" for n_spaces in range(50)] + [
        "".join(rng.choices("etaoinsh", k=20_000))
    ]
    texts += ["".join(rng.choices(pieces, k=60)) for _ in range(300)]
    assert assert_matches_sentencepiece(spark, model, texts, bucket_bytes=20_000) == [
        text or "" for text in texts
    ]


def test_encoding_preserves_state_across_chunks_even_mid_character(spark, model):
    rng = random.Random(3)
    texts = ["-" * length for length in range(20, 110)] + [
        "─" * 33,
        "=-" * 40,
        "ество" * 9,
    ]
    texts += [
        "".join(rng.choices(letters, k=50))
        for letters in ("etaoinsh", "еноат")
        for _ in range(40)
    ]
    assert_matches_sentencepiece(spark, model, texts, stretch_bytes=23)


def test_unigram_ids_match_sentencepiece(spark, tmp_path):
    """Use a hand-built model whose scores sum without rounding error and often tie."""
    rng = random.Random(2)

    def serialize_piece(piece, score, piece_type):
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    multichar_pieces = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("▁abé", *["abé"] * size)
    ]
    entries = [
        serialize_piece(piece, -rng.randrange(4, 20) / 4, 1)
        for piece in (*"▁abé", *rng.sample(multichar_pieces, 60))
    ]
    (tmp_path / "model").write_bytes(
        serialize_piece("<unk>", 0, 2)
        + serialize_piece("<s>", 0, 3)
        + b"".join(entries)
    )
    texts = [
        "".join(rng.choices("aabbéé ?", k=length)) for length in (*range(100), 3_000)
    ]
    unigram_model = PieceModel.load(str(tmp_path / "model"))
    assert_matches_sentencepiece(
        spark, unigram_model, [*texts, "ab" * 700, "a▁b"], stretch_bytes=401
    )


def test_encodes_rows_with_null_and_duplicate_ids(spark, model):
    docs_df = documents(spark, [(1, "a"), (1, "a"), (None, "a"), (2, None)])
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("ids", "bucket", "word")}
    )
    assert rows_of(sentence_pieces.encode(docs_df, model)) == [
        (None, [264]),
        (1, [264]),
        (1, [264]),
        (2, []),
    ]


def test_handles_empty_table(spark, model):
    assert sentence_pieces.encode(documents(spark, []), model).collect() == []


def test_decodes_edge_case_token_ids(spark, model):
    cases = [
        (None, None),
        ([], ""),
        ([1, 264, 264, 2], "a a"),
        ([258], "�"),
        ([35, 264], "  a"),
    ]
    cases += [([None, -1, 10**6], " ⁇ " * 3)]
    df = spark.createDataFrame(cases, "ids array<int>, text string")
    assert [
        row[0] for row in df.select(sentence_pieces.decode("ids", model)).collect()
    ] == [text for _, text in cases]
