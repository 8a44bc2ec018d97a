"""Load a SentencePiece model file into the lookup tables used for encoding and decoding."""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from draftlens.llm.batches import chunks, lists, lengths_to_offsets

# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC, _TYPE, _CHARACTER_MAP = 1, 2, 3, 3, 2
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5

# SentencePiece escapes spaces with this marker. We keep plain spaces, which take a third of the bytes.
_SPACE_MARKER = "▁"

# The lattice stores piece lengths as a bitmask in a 64-bit integer, above one piece's packed id and length.
MAX_PIECE_LENGTH = 36

_SPLIT_BYTES = 256 << 10
_PIECE_SCHEMA = pa.schema(
    {
        "piece": pa.binary(),
        "id": pa.int32(),
        "score": pa.float64(),
        "length": pa.int32(),
        "tail": pa.int32(),
    }
)


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings of a SentencePiece model.

    `pieces` holds each piece's length in characters and, for BPE, the length of its last merge's right part (`tail`).
    `surfaces` holds the bytes that each id decodes to. `byte_ids` is empty if unknown characters map to `unknown_id`.
    `adds_space` is true if normalisation prepends a space, and `only_adds_space` if that is its only effect.
    """

    serialized: bytes
    merges: bool
    pieces: pa.Table
    surfaces: pa.Array
    byte_ids: list[int]
    unknown_id: int
    adds_space: bool
    only_adds_space: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Read a unigram or BPE model. Raise ValueError for other model types and for user-defined or unused pieces."""
        serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=serialized)
        fields = _fields(serialized)
        model_type = _fields(fields.get(_TRAINER_SPEC, [b""])[0]).get(
            _TYPE, [_UNIGRAM]
        )[0]
        piece_types = [
            _fields(piece).get(_TYPE, [_NORMAL])[0] for piece in fields[_PIECES]
        ]
        texts = [
            processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            for piece_id in range(len(piece_types))
        ]
        vocab = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if piece_types[piece_id] == _NORMAL
        }
        if (
            model_type not in (_UNIGRAM, _BPE)
            or {_USER_DEFINED, _UNUSED} & {*piece_types}
            or {*"".join(vocab)} - {*vocab}
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model.")
        if max(map(len, vocab)) > MAX_PIECE_LENGTH:
            raise ValueError(
                f"{path} has pieces of more than {MAX_PIECE_LENGTH} characters."
            )
        scores = {
            text: processor.get_score(piece_id) for text, piece_id in vocab.items()
        }
        right_lengths = {
            text: _last_merge_right_length(text, scores) if model_type == _BPE else 0
            for text in vocab
        }
        pieces = [
            {
                "piece": text.encode(),
                "id": vocab[text],
                "score": scores[text],
                "length": len(text),
                "tail": right_length,
            }
            for text, right_length in right_lengths.items()
            if right_length is not None
        ]
        surfaces = [
            text.encode() if text in vocab else processor.decode([i]).encode()
            for i, text in enumerate(texts)
        ]
        byte_ids = sorted(
            filter(processor.is_byte, range(len(texts))), key=texts.__getitem__
        )
        for byte_value, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte_value])
        has_character_map = any(
            _fields(fields.get(_NORMALIZER_SPEC, [b""])[0]).get(_CHARACTER_MAP, ())
        )
        return cls(
            serialized,
            merges=model_type == _BPE,
            pieces=pa.Table.from_pylist(pieces, _PIECE_SCHEMA),
            surfaces=pa.array(surfaces, pa.binary()),
            byte_ids=byte_ids,
            unknown_id=processor.unk_id(),
            adds_space=processor.normalize("a").startswith(_SPACE_MARKER),
            only_adds_space=not has_character_map
            and processor.normalize("a  b ") == "▁a▁▁b▁",
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. A null list decodes to null.

        Control ids produce no output. Null and out-of-vocabulary ids are treated as unknown, and invalid UTF-8 bytes
        become U+FFFD. This inverts encoding up to the model's normalisation, which at least maps "▁" to a space.
        """
        ids, offsets = id_lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        raw_texts = pc.binary_join(
            lists(offsets, self.surfaces.take(ids)), pa.scalar(b"")
        ).to_pylist()
        is_empty = pc.binary_length(self.surfaces).to_numpy() == 0
        literal_ids = {self.unknown_id, *self.byte_ids}

        def decode_text(text: bytes, start: int) -> str:
            if (
                self.adds_space
                and text
                and next(i for i in ids[start:] if not is_empty[i]) not in literal_ids
            ):
                text = text.removeprefix(b" ")
            return text.decode(errors="replace")

        texts = [
            decode_text(text, start)
            for text, start in zip(raw_texts, offsets, strict=False)
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


class WordSplitter:
    """Normalises texts and splits them between any two characters that are never adjacent in a piece.

    No piece can span such a boundary, so the resulting words can be encoded independently. A run of out-of-vocabulary
    characters forms its own word.
    """

    def __init__(self, model: PieceModel):
        if model.only_adds_space:
            self._normalise = " {}".format
        else:
            self._normalise = SentencePieceProcessor(
                model_proto=model.serialized
            ).normalize
        pieces = model.pieces["piece"].cast(pa.string()).to_pylist()
        char_to_id = {
            char: char_id
            for char_id, char in enumerate(sorted({*"".join(pieces)}), start=1)
        }
        self._numbers = np.zeros(0x110000, np.uint16)
        self._numbers[list(map(ord, char_to_id))] = list(char_to_id.values())
        bigrams = {
            (0, 0),
            *(
                pair
                for piece in pieces
                for pair in pairwise(map(char_to_id.get, piece))
            ),
        }
        self._joined = np.zeros((len(char_to_id) + 1,) * 2, bool)
        self._joined[*zip(*bigrams, strict=True)] = True

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the UTF-8 words of all texts, and each text's offset into that array."""
        results = (
            self._split(chunk["text"])
            for chunk in chunks([pa.record_batch({"text": texts})], size=_SPLIT_BYTES)
        )
        words, counts = zip(*results, strict=True)
        return pa.concat_arrays(words), lengths_to_offsets(np.concatenate(counts))

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        normalised = [
            self._normalise(text) if text else "" for text in texts.to_pylist()
        ]
        concatenated = "".join(normalised).replace(_SPACE_MARKER, " ")
        text_starts = lengths_to_offsets(np.array([len(text) for text in normalised]))
        char_ids = self._numbers[np.frombuffer(concatenated.encode("utf-32-le"), "<u4")]
        is_boundary = np.ones(len(char_ids) + 1, bool)
        is_boundary[1:-1] = ~self._joined[char_ids[:-1], char_ids[1:]]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        data = concatenated.encode() + b" "
        char_starts = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        buffers = [
            None,
            pa.py_buffer(char_starts[boundaries].astype(np.int32)),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        ), np.diff(np.searchsorted(boundaries, text_starts))


def _last_merge_right_length(piece: str, scores: dict[str, float]) -> int | None:
    """Return the right part's length in the piece's last BPE merge: 0 for one character, None if it is unreachable."""
    symbols, right_length = list(piece), 0
    while len(symbols) > 1:
        merges = [
            (-scores[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]
        if not merges:
            return None
        pos = min(merges)[1]
        right_length = len(symbols[pos + 1])
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return right_length


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: integers for varints, bytes for all other wire types."""
    offset, fields = 0, {}

    def read_varint() -> int:
        nonlocal offset
        value, shift, has_more = 0, 0, True
        while has_more:
            value, has_more = (
                value | (message[offset] & 0x7F) << shift,
                message[offset] & 0x80,
            )
            offset, shift = offset + 1, shift + 7
        return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields.setdefault(field_number, []).append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields.setdefault(field_number, []).append(message[offset : offset + size])
            offset += size
    return fields
