"""Token ids of whole texts from a trained tokenizer file.

A BPE tokenizer never merges across white space or from letters into punctuation,
so a text's ids are those of the pieces between such places, one after the other.
Each distinct piece is encoded once and found again by its hash, which makes
ordinary text several times faster than encoding every text anew.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchside.llm import words

#: Pieces that a process remembers, at about 35 bytes each, before it starts over.
REMEMBERED = 1_500_000
_VISIBLE = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
_LETTER = ((np.arange(256) | 0x20) >= 0x61) & ((np.arange(256) | 0x20) <= 0x7A)
_PUNCTUATION = _VISIBLE & ~_LETTER & ~((np.arange(256) >= 0x30) & (np.arange(256) <= 0x39))
_LATIN = string.ascii_letters + "".join(map(chr, range(0xC0, 0x100))).replace("\xd7", "").replace("\xf7", "")
_WORD = re.compile(f" ?[{_LATIN}]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file."""
    return Encoder(path)


class Encoder:
    """Encodes texts as the tokenizer does without adding special tokens. A string in the text that names one gives its id."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.named = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        # How the tokenizer spells letters, and a space before one, for its merge table.
        self.spelling = {ord(c): self._spelled(c) for c in _LATIN}
        self.spelling[ord(" ")] = self._spelled(" a").removesuffix(self._spelled("a"))
        self.forget()

    def _spelled(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def forget(self) -> None:
        self.keys, self.at, self.size = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and the offset where each text's ids begin."""
        special = pc.fill_null(pc.match_substring_regex(texts, self.named), False) if self.named else pa.array([False])
        if not pc.any(special).as_py():
            return self._encode(texts)
        # Texts that name a special token are rare and encoded whole.
        ids, bounds = self._encode(pc.if_else(special, "", texts))
        parts = np.split(ids, bounds[1:-1])
        for i in np.flatnonzero(special.to_numpy(zero_copy_only=False)).tolist():
            parts[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw, bounds = words.text_bytes(texts)
        starts = _pieces(raw, bounds)
        ends = np.append(starts[1:], len(raw))[: len(starts)]
        keys, first, piece = np.unique(words.hash_spans(raw, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > REMEMBERED:
            self.forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            self._learn(keys[new], raw.tobytes(), starts[first[new]], ends[first[new]])
        entry = np.searchsorted(self.keys, keys)[piece]
        sizes = self.size[entry]
        end = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.at[entry] - end[:-1], sizes) + np.arange(end[-1])]
        return ids, end[np.searchsorted(starts, bounds)]

    def _learn(self, keys: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        merge = self.tokenizer.model.tokenize
        found = [[t.id for t in merge(x.translate(self.spelling))] if _WORD.fullmatch(x) else None for x in texts]
        other = [i for i, x in enumerate(found) if x is None]
        for i, encoding in zip(other, self.tokenizer.encode_batch_fast([texts[i] for i in other], add_special_tokens=False), strict=True):
            found[i] = encoding.ids
        size = np.fromiter(map(len, found), np.int64, len(found))
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum()))])
        everything = np.concatenate([self.keys, keys])
        by = np.argsort(everything, kind="stable")
        self.keys, self.at, self.size = everything[by], np.concatenate([self.at, at])[by], np.concatenate([self.size, size])[by]


def _pieces(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces begin: with each text, and at white space or punctuation right
    behind a Latin letter, or white space behind any visible ASCII character. Behind
    anything else, which might be white space of its own, the piece goes on."""
    if not len(raw):
        return np.empty(0, np.int64)
    letter = _LETTER[raw]
    letter[1:] |= (raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7)
    begins = np.zeros(len(raw), bool)
    begins[1:] = (letter[:-1] | _VISIBLE[raw[:-1]]) & ~words.NOT_SPACE[raw[1:]] | letter[:-1] & _PUNCTUATION[raw[1:]]
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(begins)


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
