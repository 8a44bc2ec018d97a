"""The chat template: typed content parts, a visitor that flattens them to text, and a parser for that text.

    <s>[SYS]Be brief.[/SYS][INST]What is this?<|image|>[/INST][RESP]A map.</s>[ROLE]tool[SAYS]done[/ROLE]

Control strings in the input are escaped by inserting a backslash after their first character; already escaped ones get
one more. Every control string in the output therefore comes from the template, and all other text is unchanged.
"""

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

_BOS_TOKEN = "<s>"
_TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[RESP]", "</s>"),
}
_ROLE = "[ROLE]"
_SAYS = "[SAYS]"
_END_ROLE = "[/ROLE]"
_PLACEHOLDERS = {kind: f"<|{kind}|>" for kind in ("image", "audio", "document")}
CONTROL_STRINGS = (
    _BOS_TOKEN,
    *sum(_TURN_DELIMITERS.values(), ()),
    _ROLE,
    _SAYS,
    _END_ROLE,
    *_PLACEHOLDERS.values(),
)

_ESCAPABLE = re.compile(
    "|".join(
        rf"{re.escape(marker[0])}\\*{re.escape(marker[1:])}"
        for marker in CONTROL_STRINGS
    )
)
_ROLES_BY_OPENER = {opener: role for role, (opener, _) in _TURN_DELIMITERS.items()}
_CLOSERS = dict(_TURN_DELIMITERS.values()) | {_ROLE: _END_ROLE}


def escape(text: str) -> str:
    """Escape all control strings in `text`."""
    return _ESCAPABLE.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPABLE.sub(lambda match: match[0].replace("\\", "", 1), text)


@dataclass(frozen=True)
class Template:
    """Token counts for attachment placeholders, and whether the loss includes the assistant's end-of-turn marker.

    An attachment whose size is missing or not a positive number falls back to `default_tokens`.
    """

    image_patch_pixels: int = 28
    audio_tokens_per_second: int = 25
    document_tokens_per_page: int = 512
    default_tokens: int = 256
    loss_on_end_mark: bool = False


class ContentPart(NamedTuple):
    """One content part of a turn. A null type is treated as text, and an unknown type as a document."""

    type: str | None = None
    text: str | None = None
    uri: str | None = None
    width: int | None = None
    height: int | None = None
    seconds: float | None = None
    pages: int | None = None

    def accept(self, visitor: "Flattener") -> None:
        """Dispatch to the visitor method for this part's type."""
        handlers = {
            "text": visitor.visit_text,
            "image": visitor.visit_image,
            "audio": visitor.visit_audio,
        }
        handlers.get(self.type or "text", visitor.visit_document)(self)


class Flattener:
    """Visitor that renders content parts to text, turn by turn. Offsets are zero-based and count code points."""

    def __init__(self, template: Template):
        self.loss_spans: list[dict] = []
        self.attachments: list[dict] = []
        self._template = template
        self._pieces = [_BOS_TOKEN]
        self._length = len(_BOS_TOKEN)
        self._unwritten = []

    @property
    def text(self) -> str:
        """The formatted text of all turns added so far."""
        return "".join(self._pieces)

    def add_turn(self, role: str, parts: Iterable[ContentPart]) -> None:
        """Append a turn, recording a loss span if it is an assistant turn."""
        opener, closer = _TURN_DELIMITERS.get(role) or (
            f"{_ROLE}{escape(role)}{_SAYS}",
            _END_ROLE,
        )
        start = self._write_mark(opener) + len(opener)
        for part in parts:
            part.accept(self)
        end = self._write_mark(closer)
        if role == "assistant":
            self.loss_spans.append(
                {
                    "start": start,
                    "end": self._length if self._template.loss_on_end_mark else end,
                }
            )

    def visit_text(self, part: ContentPart) -> None:
        """Buffer text so adjacent parts are escaped together, since a control string can span multiple parts."""
        self._unwritten.append(part.text or "")

    def visit_image(self, part: ContentPart) -> None:
        """Add an image attachment with one token per patch."""
        patches = (
            _count_units(pixels, self._template.image_patch_pixels)
            for pixels in (part.width, part.height)
        )
        self._attach("image", part, math.prod(patches))

    def visit_audio(self, part: ContentPart) -> None:
        """Add an audio attachment with a token count proportional to its duration."""
        self._attach(
            "audio",
            part,
            _count_units(
                (part.seconds or 0) * self._template.audio_tokens_per_second, 1
            ),
        )

    def visit_document(self, part: ContentPart) -> None:
        """Add a document attachment with a token count proportional to its page count."""
        self._attach(
            "document",
            part,
            _count_units(part.pages, 1) * self._template.document_tokens_per_page,
        )

    def _attach(self, kind: str, part: ContentPart, tokens: int) -> None:
        offset = self._write_mark(_PLACEHOLDERS[kind])
        tokens = tokens or self._template.default_tokens
        self.attachments.append(
            {"kind": kind, "uri": part.uri, "offset": offset, "tokens": tokens}
        )

    def _write_mark(self, marker: str) -> int:
        text, self._unwritten = escape("".join(self._unwritten)), []
        self._pieces += [text, marker]
        self._length += len(text) + len(marker)
        return self._length - len(marker)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Return (role, unescaped content) for each turn, keeping placeholders. Raises ValueError on malformed input."""
    if not formatted.startswith(_BOS_TOKEN):
        raise ValueError(f"A formatted conversation starts with {_BOS_TOKEN}.")
    turns, offset = [], len(_BOS_TOKEN)
    while offset < len(formatted):
        opener = formatted[offset : formatted.find("]", offset) + 1]
        if opener not in _CLOSERS:
            raise ValueError(f"No turn starts at offset {offset}.")
        end = formatted.index(_CLOSERS[opener], offset)
        content = formatted[offset + len(opener) : end]
        role, content = (
            content.split(_SAYS)
            if opener == _ROLE
            else (_ROLES_BY_OPENER[opener], content)
        )
        turns.append((unescape(role), unescape(content)))
        offset = end + len(_CLOSERS[opener])
    return turns


def _count_units(size: float | None, unit_size: int) -> int:
    return math.ceil(size / unit_size) if size and 0 < size < math.inf else 0
