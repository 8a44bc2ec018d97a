"""Test that token files round-trip the tokenizer output frame by frame. Any corruption is injected by the tests."""

import io
import json
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from draftlens.llm import mixing, word_encoder
from draftlens.llm.corpus import get_tokenizer_path
from draftlens.llm.seekable import SeekableReader, SeekableWriter
from draftlens.llm.token_files import read_tokens, write_tokens
from tests.builders import frame, rows_of
from tests.llm.builders import EDGE_CASE_TEXTS, documents, prose

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's <|endoftext|>ΟΔΟΣ ́x İ 3.14",
    "x" * 5_000,
    prose(random.Random(1), 9_000),
]
TEXTS += [prose(random.Random(length), length) for length in range(60)]
ROWS = list(
    zip(random.Random(2).sample(range(-99, 99), len(TEXTS)), TEXTS, strict=True)
)


def expected_token_rows(rows, name=WORDS, end_id=2):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoded = [
        (i, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for i, text in sorted(rows)
    ]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(encoded, starts, strict=False)
    ]


@pytest.mark.parametrize(("name", "end_id"), [(WORDS, 2), (BYTES, 70_000)])
def test_round_trip_matches_tokenizer_output(spark, tmp_path, name, end_id):
    manifest = write_tokens(
        documents(spark, ROWS),
        str(tmp_path),
        get_tokenizer_path(name),
        end_id,
        frame_bytes=300,
    )
    assert rows_of(read_tokens(spark, str(tmp_path))) == expected_token_rows(
        ROWS, name, end_id
    )

    compressed = b"".join(
        (tmp_path / file).read_bytes() for _, file in rows_of(manifest, "start", "file")
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(compressed), read_across_frames=True)
        .read()
    )
    all_ids = [
        token for *_, ids in expected_token_rows(ROWS, name, end_id) for token in ids
    ]
    assert (
        np.frombuffer(decompressed, "<u2" if end_id == 2 else "<u4").tolist() == all_ids
    )


def test_reads_only_frames_of_requested_documents(spark, tmp_path):
    manifest = write_tokens(
        documents(spark, ROWS),
        str(tmp_path),
        get_tokenizer_path(WORDS),
        2,
        frame_bytes=1,
    )
    first_shard = tmp_path / rows_of(manifest, "start", "file")[0][1]
    first_shard.write_bytes(b"junk" + first_shard.read_bytes()[4:])
    (tmp_path / "shard-of-a-lost-attempt.tokens.zst").write_bytes(b"half")
    first, second, *_, last = expected_token_rows(ROWS)

    requested_ids_df = frame(
        spark, "doc_id bigint", zip([second[0], last[0], last[0], None, -1_000, 1_000])
    )
    assert rows_of(read_tokens(spark, str(tmp_path), requested_ids_df)) == [
        second,
        last,
    ]
    with pytest.raises(Exception, match="Frame 0 is damaged"):
        read_tokens(
            spark, str(tmp_path), frame(spark, "doc_id bigint", [first[:1]])
        ).collect()


def test_handles_null_and_duplicate_ids_and_column_collisions(spark, tmp_path):
    df = documents(
        spark, [(1, "a"), (1, "a"), (None, "b"), (2, None), (2, "c")]
    ).withColumn("start", lit("mine"))
    write_tokens(df, str(tmp_path), get_tokenizer_path(WORDS), 2)
    packed = [
        (*row[:3], np.array(row[3], "<u4").tobytes())
        for row in expected_token_rows([(1, "a"), (2, "c")])
    ]
    assert rows_of(read_tokens(spark, str(tmp_path), packed=True)) == packed
    with pytest.raises(FileExistsError):
        write_tokens(df, str(tmp_path), get_tokenizer_path(WORDS), 2)


def test_data_mix_round_trips_with_repeated_and_long_documents(spark, tmp_path):
    rows = [(1, "once upon a time"), (2, "again " * 200_000)]
    mixed_df = mixing.mix(
        documents(spark, rows), mixing.MixConfig([1], budget=3, max_epochs=3)
    )
    write_tokens(mixed_df, str(tmp_path), get_tokenizer_path(WORDS), 2)
    assert rows_of(read_tokens(spark, str(tmp_path))) == expected_token_rows(rows * 3)


@pytest.mark.parametrize(
    "change",
    [
        {
            "normalizer": {
                "type": "Replace",
                "pattern": {"String": "new york"},
                "content": "nyc",
            }
        },
        {
            "pre_tokenizer": {
                "type": "Split",
                "pattern": {"Regex": r"\w+(?! x)"},
                "behavior": "Removed",
                "invert": True,
            }
        },
        {"pre_tokenizer": None},
        {"added_tokens": [{"content": "two words"}]},
    ],
)
def test_wordwise_encoding_is_unsupported_when_tokenizer_can_span_whitespace(change):
    tokenizer_config = json.loads(Path(get_tokenizer_path(WORDS)).read_text())
    assert word_encoder.supports_wordwise_encoding(tokenizer_config)
    assert not word_encoder.supports_wordwise_encoding(tokenizer_config | change)


def test_empty_input_round_trips(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), get_tokenizer_path(WORDS), 2)
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_corrupted_byte_fails_frame_checksum():
    stream = pa.BufferOutputStream()
    random_bytes = random.Random(3).randbytes(200)
    writer = SeekableWriter(stream)
    writer.add_frame(random_bytes)
    writer.add_frame(b"sound")
    writer.finish()
    data = bytearray(stream.getvalue())
    data[100] ^= 1
    reader = SeekableReader(pa.BufferReader(data))
    assert reader.frame(1) == b"sound"
    with pytest.raises(ValueError, match="checksum"):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(data[:-1]))


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(word_encoder, "_REMEMBERED_BYTES", 500)
    encoder = word_encoder.WordEncoder(Path(get_tokenizer_path(WORDS)).read_text())
    for (_, text), (*_, ids) in zip(
        sorted(ROWS), expected_token_rows(ROWS), strict=True
    ):
        assert encoder.encode(pa.array([text], pa.string())).to_pylist() == [ids[:-1]]
    assert 0 < len(encoder._words) < 200
