"""Encode text with the tokenizers library, caching token ids per word for whitespace-insensitive tokenizers."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from draftlens.llm.batches import Words, concatenate_lists, lists, lengths_to_offsets

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 512

# Tokenizer steps whose output for a word doesn't depend on its context, listed by the library's type names.
_WORDWISE_NORMALIZERS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WHITESPACE_PRE_TOKENIZERS = ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")
_WORDWISE_PRE_TOKENIZERS = (
    *_WHITESPACE_PRE_TOKENIZERS,
    "ByteLevel",
    "Digits",
    "Punctuation",
    "Split",
)
# Matches regexes built only from letters, letter or digit classes, and negated classes that exclude whitespace.
_SPACELESS_PATTERN = re.compile(
    r"(?:[\w'|+]|\[(?:\\p\{[LN]\})+\]|\[\^\\s(?:\\p\{[LN]\})*\])+"
)


def supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether a tokenizer's declared steps discard all whitespace and process each word independently."""
    normalizers = _flatten_steps(definition["normalizer"], "normalizers")
    first, *rest = _flatten_steps(definition["pre_tokenizer"], "pretokenizers") or [
        {"type": None}
    ]
    keeps_only_matches = (
        first["type"] == "Split" and first["invert"] and first["behavior"] == "Removed"
    )
    excludes_whitespace = keeps_only_matches and bool(
        _SPACELESS_PATTERN.fullmatch(first["pattern"].get("Regex", ""))
    )
    return (
        all(
            step["type"] in _WORDWISE_NORMALIZERS
            or step == _COLLAPSE_WHITESPACE_NORMALIZER
            for step in normalizers
        )
        and (first["type"] in _WHITESPACE_PRE_TOKENIZERS or excludes_whitespace)
        and all(step["type"] in _WORDWISE_PRE_TOKENIZERS for step in rest)
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )


def _flatten_steps(step: dict | None, key: str) -> list[dict]:
    if step is None:
        return []
    return (
        [leaf for child in step[key] for leaf in _flatten_steps(child, key)]
        if step["type"] == "Sequence"
        else [step]
    )


class WordEncoder:
    """Encodes texts like `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    If the tokenizer passes `supports_wordwise_encoding`, a text's token ids are the concatenated ids of its words.
    Each distinct word is then encoded once and cached, up to a fixed memory limit. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._goes_by_word = supports_wordwise_encoding(json.loads(definition))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        if not self._goes_by_word:
            return pa.array(
                [self._encode_text(text or "") for text in texts.to_pylist()],
                _TOKEN_IDS_TYPE,
            )
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict all but the oldest quarter of the cache, since frequent words tend to appear early.
            self._words, self._ids = (
                self._words[: len(self._words) // 4],
                self._ids[: len(self._ids) // 4],
            )
        words = Words(texts)
        dict_encoded = words.strings.cast(pa.string()).dictionary_encode()
        distinct_words = dict_encoded.dictionary
        dict_indices = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        self._words = pa.concat_arrays([self._words, new_words])
        return concatenate_lists(
            self._ids.take(cache_indices).take(dict_encoded.indices), words.offsets
        )

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return lists(
            lengths_to_offsets(token_counts), np.array(encoding.ids, np.uint32)
        )
