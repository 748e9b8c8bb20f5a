"""Encode batches of text with the ``tokenizers`` library within a single Spark task."""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickloom.llm.arrays import list_array

MAX_REMEMBERED_BYTES = 64 << 20

_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_CLOSING_MARKS = '.,;:!?")#$%&*'

# Tokenizer pipeline steps that process whitespace-separated words independently. The
# pre-tokenizers also split letters from trailing punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


class Encoder:
    """Encode texts as token ids, without special tokens, truncation or padding.

    If the tokenizer definition shows that it drops whitespace and processes words independently, a
    text's ids are the concatenation of its words' ids. Each distinct word is then encoded once and
    cached. Words of Latin letters take a fast path straight to the model, using a translation table
    that reproduces the normalizer and pre-tokenizer.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = is_wordwise(json.loads(definition))
        self._known = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.uint32())}
        ).empty_table()
        if self._is_wordwise:
            self._spelling = self._spell_letters()
            letters = "".join(map(chr, self._spelling))
            pattern = f"([{letters}]+)([{_CLOSING_MARKS}]*)" if letters else "(?!)"
            self._plain_word = re.compile(pattern)
            self._marks_ids = lru_cache(self._text_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. ``texts`` must not contain nulls."""
        if not self._is_wordwise:
            ids = _encode_each(texts, self._text_ids)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.take(words.offsets).to_numpy()

    def _recall(self, words: pa.Array) -> pa.Array:
        positions = pc.index_in(self._known["word"], value_set=words)
        hit_idx = positions.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        new_words = words.take(miss_idx)
        new_ids = _encode_each(new_words, self._word_ids)
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(positions.is_valid()).chunks, new_ids]
        )
        if self._known.nbytes < MAX_REMEMBERED_BYTES:
            new_entries = pa.table({"word": new_words, "ids": new_ids})
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.take(np.argsort(np.concatenate([hit_idx, miss_idx])))

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _word_ids(self, word: str) -> list[int]:
        if not (match := self._plain_word.fullmatch(word)):
            return self._text_ids(word)
        tokens = self._tokenizer.model.tokenize(match[1].translate(self._spelling))
        return [token.id for token in tokens] + self._marks_ids(match[2])

    def _spell_letters(self) -> dict[int, str]:
        """Map each Latin letter that does not split a word to its pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]

        char_map = {letter: "".join(pre_tokenize(letter)) for letter in _LATIN_LETTERS}
        safe_letters = (
            c
            for c in char_map
            if pre_tokenize(f"a{c}a") == [char_map["a"] + char_map[c] + char_map["a"]]
        )
        return {ord(letter): char_map[letter] for letter in safe_letters}


def _encode_each(texts: pa.Array, encode_fn: Callable[[str], list[int]]) -> pa.Array:
    ids, offsets = array("I"), [0]
    for text in texts.to_pylist():
        ids.fromlist(encode_fn(text))
        offsets.append(len(ids))
    return list_array(np.array(ids, np.uint32), np.array(offsets))


def is_wordwise(definition: dict) -> bool:
    """Return whether a tokenizer encodes whitespace-separated words independently of context."""

    def get_steps(stage: str, list_key: str) -> list[dict]:
        return (
            definition[stage].get(list_key, [definition[stage]])
            if definition.get(stage)
            else []
        )

    def is_safe_token(token: str) -> bool:
        return token.split() == [token] and not set(token) <= {
            *_LATIN_LETTERS,
            *_CLOSING_MARKS,
        }

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and splitter in _WORD_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            is_safe_token(token["content"])
            for token in definition.get("added_tokens", [])
        )
        and not definition["model"].get("dropout")
    )
