"""Cached text encoding at pre-token level, so the tokenizers library encodes each distinct pre-token only once.

A tokenizer never merges across pre-token boundaries. Texts are split only where the bytes guarantee such
a boundary, so each piece holds one or more pre-tokens and its ids do not depend on adjacent pieces. For
an unrecognized tokenizer configuration no boundary is guaranteed, so each text is a single piece.
"""

import hashlib
import json
import os
import re
import string
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reelstar.llm.batches import (
    Ragged,
    find_byte_runs,
    pack_uint64_prefixes,
    splitmix64,
    utf8_bytes,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CACHE_BITS = 21
MAX_LOAD_FACTOR = 0.7
INLINE_KEY_BYTES = 15

# Split pattern used by word-level BPE tokenizers. It drops all whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]

# UTF-8 lead bytes of the whitespace characters not in `string.whitespace`.
_OTHER_SPACE_LEAD_BYTES = b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
_FIRST_COMBINING_BYTE = 0xCC
_END_OF_CYRILLIC = 0x500
_BYTE_LEVEL_SPACE = "Ġ"

_SPACE, _BREAK, _PERHAPS_SPACE, _OTHER, _ALPHANUMERIC, _PUNCTUATION = range(6)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition. Relative paths are resolved against `TOKENIZER_DIR`, if set."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_text("utf-8")


class Pieces(NamedTuple):
    """Byte spans of `data`, each with a two-integer key: its packed bytes and length, or a digest for long spans."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray

    @classmethod
    def cut(cls, data: bytes, starts: np.ndarray, ends: np.ndarray) -> "Pieces":
        lengths = ends - starts
        keys = np.stack(
            [pack_uint64_prefixes(data, starts, lengths), lengths.view(np.uint64) << 56]
        )
        wide_idx = np.flatnonzero(lengths > 8)
        keys[1, wide_idx] |= pack_uint64_prefixes(
            data, starts[wide_idx] + 8, lengths[wide_idx] - 8
        )
        pieces = cls(data, starts, ends, keys)
        digest_idx = wide_idx[lengths[wide_idx] > INLINE_KEY_BYTES]
        piece_bytes = pieces.take(digest_idx).spelled()
        digests = (
            hashlib.sha256(piece).digest()[:INLINE_KEY_BYTES] + b"\xff"
            for piece in piece_bytes
        )
        keys[:, digest_idx] = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T
        return pieces

    def take(self, indices: np.ndarray | slice) -> "Pieces":
        return Pieces(
            self.data, self.starts[indices], self.ends[indices], self.keys[:, indices]
        )

    def spelled(self) -> list[bytes]:
        return [
            self.data[start:end]
            for start, end in zip(self.starts.tolist(), self.ends.tolist(), strict=True)
        ]


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct key, and a code mapping every key to its distinct key."""
    order = np.lexsort(keys)
    is_first = np.ones(len(order), bool)
    is_first[1:] = np.diff(keys[:, order]).any(axis=0)
    codes = np.empty(len(order), np.int64)
    codes[order] = np.cumsum(is_first) - 1
    return order[is_first], codes


class PieceTable(NamedTuple):
    """A linear-probing hash table from piece keys to positive integers, backed by two flat arrays."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def empty(cls, bits: int, value_type: type) -> "PieceTable":
        return cls(np.zeros((2, 1 << bits), np.uint64), np.zeros(1 << bits, value_type))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        slots = self._home(keys)
        found = self.values[slots]
        pending = np.flatnonzero(self._holds_another(slots, keys))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) & (len(self.values) - 1)
            found[pending] = self.values[slots]
            collisions = np.flatnonzero(self._holds_another(slots, keys[:, pending]))
            pending = pending[collisions]
            slots = slots[collisions]
        return found

    def insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct keys that are not yet in the table. On a collision, the first key takes the slot."""
        pending = np.arange(len(values))
        slots = self._home(keys)
        while len(pending):
            free = np.flatnonzero(self.values[slots] == 0)
            inserted = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[:, slots[inserted]] = keys[:, pending[inserted]]
            self.values[slots[inserted]] = values[pending[inserted]]
            pending = np.delete(pending, inserted)
            slots = (np.delete(slots, inserted) + 1) & (len(self.values) - 1)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return splitmix64(keys[0] + 31 * keys[1]).view(np.int64) & (
            len(self.values) - 1
        )

    def _holds_another(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        stored = self.keys[1][slots]
        return (stored != 0) & ((stored != keys[1]) | (self.keys[0][slots] != keys[0]))


class PieceEncoder:
    """A tokenizer wrapper that caches encoded pieces. The cache is cleared when it fills up.

    No special tokens are added, and padding and truncation are disabled. Special tokens that appear
    in a text get the library's default handling.
    """

    def __init__(self, tokenizer_json: str, cache_bits: int = CACHE_BITS):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

        config = json.loads(tokenizer_json)
        added_text = "".join(token["content"] for token in config["added_tokens"])
        uses_context = any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
        can_split = not uses_context and added_text == "".join(
            added_text.lower().split()
        )
        self._keeps_spaces = (
            can_split
            and config["normalizer"] is None
            and config["pre_tokenizer"] == _BYTE_LEVEL
        )
        self._drops_spaces = (
            can_split
            and config["normalizer"]
            == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
            and config["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": _WORD_SPLITS}
        )
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._kinds = _build_byte_class_table(self._added)
        self._spellings = (
            self._letter_spellings() if self._keeps_spaces or self._drops_spaces else {}
        )
        self._plain_word = re.compile(
            f" ?[{''.join(map(chr, self._spellings))}]+" if self._spellings else "(?!)"
        )
        self._spellings[ord(" ")] = _BYTE_LEVEL_SPACE
        self._cache_bits = cache_bits
        self._clear()

    def split(self, texts: pa.Array) -> tuple[Pieces, np.ndarray]:
        """Split non-null texts, returning the pieces and the piece count per text."""
        data, offsets = utf8_bytes(texts)
        byte_classes = np.frombuffer(data.translate(self._kinds), np.uint8)
        prev_class = byte_classes[:-1]
        next_class = byte_classes[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._keeps_spaces or self._drops_spaces:
            is_boundary[1:-1] = (prev_class == _ALPHANUMERIC) & (
                next_class == _PUNCTUATION
            )
        if self._keeps_spaces:
            # Split off the last whitespace before a word. A space prefixes the word; any other is its own piece.
            word_follows = next_class > _PERHAPS_SPACE
            word_follows[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
            is_boundary[:-2] |= (prev_class <= _BREAK) & word_follows
            is_boundary[1:-1] |= (prev_class == _BREAK) & word_follows
        is_boundary[offsets] = True
        in_piece = (
            byte_classes > _BREAK if self._drops_spaces else np.ones(len(data), bool)
        )
        pieces = Pieces.cut(
            self._folded(data) if self._drops_spaces else data,
            *find_byte_runs(in_piece, is_boundary),
        )
        return pieces, np.diff(np.searchsorted(pieces.starts, offsets))

    def encode(self, pieces: Pieces) -> Ragged:
        """Return the token ids of each piece."""
        batch_size = len(self._table.values) // 8
        starts = range(0, max(len(pieces.starts), 1), batch_size)
        return Ragged.stack(
            [
                self._through_cache(pieces.take(slice(start, start + batch_size)))
                for start in starts
            ]
        )

    def encode_texts(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        pieces, counts = self.split(texts)
        ids = self.encode(pieces)
        return Ragged(ids.values, Ragged(ids.lengths, counts).sums(ids.lengths))

    def _folded(self, data: bytes) -> bytes:
        """Lowercase ASCII letters before tokenizing, unless that could affect a combining mark or special token."""
        lowered = data.lower()
        if any(token in lowered for token in self._added):
            return data
        original = np.frombuffer(data, np.uint8)
        folded = np.frombuffer(lowered, np.uint8).copy()
        maybe_accented = np.flatnonzero(original[1:] >= _FIRST_COMBINING_BYTE)
        folded[maybe_accented] = original[maybe_accented]
        return folded.tobytes()

    def _through_cache(self, pieces: Pieces) -> Ragged:
        if len(self._ids) > MAX_LOAD_FACTOR * len(self._table.values) or len(
            self._ids.values
        ) > 4 * len(self._table.values):
            self._clear()
        entries = self._table.find(pieces.keys)
        misses = np.flatnonzero(entries == 0)
        if len(misses):
            unique_idx, codes = factorize_keys(pieces.keys[:, misses])
            new_pieces = pieces.take(misses[unique_idx])
            entries[misses] = len(self._ids) + codes
            self._table.insert(
                new_pieces.keys, len(self._ids) + np.arange(len(unique_idx))
            )
            self._ids = Ragged.stack(
                [self._ids, self._through_library(new_pieces.spelled())]
            )
        return self._ids.take(entries)

    def _through_library(self, pieces: list[bytes]) -> Ragged:
        """Encode pieces. A plain word is always a single pre-token, so it is passed directly to the tokenizer model."""
        model = self._tokenizer.model
        ids = []
        lengths = []
        for piece in map(bytes.decode, pieces):
            if self._plain_word.fullmatch(piece):
                piece_ids = [
                    token.id
                    for token in model.tokenize(piece.translate(self._spellings))
                ]
            else:
                piece_ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
            ids += piece_ids
            lengths.append(len(piece_ids))
        return Ragged(np.array(ids, self._ids.values.dtype), np.array(lengths))

    def _letter_spellings(self) -> dict[int, str]:
        """Map each Latin, Greek and Cyrillic letter to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        char_map = {}
        for letter in filter(str.isalpha, map(chr, range(_END_OF_CYRILLIC))):
            normalized = (
                letter if normalizer is None else normalizer.normalize_str(letter)
            )
            pre_tokens = self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            if len(pre_tokens) == 1:
                char_map[ord(letter)] = pre_tokens[0][0]
        return char_map

    def _clear(self) -> None:
        self._table = PieceTable.empty(self._cache_bits, np.int32)
        self._ids = Ragged(
            np.empty(0, np.min_scalar_type(max(self._tokenizer.get_vocab().values()))),
            np.zeros(1),
        )


def _build_byte_class_table(special_tokens: list[bytes]) -> bytes:
    """Build a byte-to-class lookup table that prevents splits in a special token or the whitespace before it."""
    byte_classes = np.full(256, _OTHER, np.uint8)
    byte_classes[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
    byte_classes[
        list(set(string.punctuation.encode()) - set(b"".join(special_tokens)))
    ] = _PUNCTUATION
    byte_classes[
        [*_OTHER_SPACE_LEAD_BYTES, *(token[0] for token in special_tokens)]
    ] = _PERHAPS_SPACE
    byte_classes[list(string.whitespace.encode())] = _BREAK
    byte_classes[ord(" ")] = _SPACE
    return byte_classes.tobytes()
