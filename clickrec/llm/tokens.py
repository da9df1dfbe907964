"""Token ids of whole texts by a tokenizer file, remembering the ids of each distinct word."""

from __future__ import annotations

import json
import re
import struct
from itertools import islice
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Tokenizers never join a character to white space after it, and put at most one space before a word.
# So a text may be cut before each single space that a word follows, and each part encoded by itself.
UNSAFE = re.compile(r" (?=\s)| $")
# Words remembered per Python worker. At this number the later half is forgotten: common words come early.
REMEMBERED = 1_000_000
LONGEST = 64


class Memory:
    """Encodes texts as little-endian unsigned 32-bit ids; the same as one call over each whole text.

    Special tokens' names that stand in a text are ordinary text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        """The ids from one call of the tokenizer."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of new words: those of usual form in one call, told apart by where each id's text starts."""
        easy = [w for w in words if len(w) <= LONGEST and not w[-1:].isspace() and (w[:1] == " " or not w[:1].isspace())]
        found = {w: self.whole(w) for w in set(words).difference(easy)}
        if easy:
            encoded = self.tokenizer.encode("\n" + "\n".join(easy), add_special_tokens=False)
            at = np.fromiter((start for start, _ in encoded.offsets), np.int64, len(encoded.ids))
            ends = np.cumsum(np.fromiter(map(len, easy), np.int64, len(easy)) + 1)
            froms = np.searchsorted(at, np.r_[0, ends[:-1]] + 1).tolist()
            tos = np.searchsorted(at, ends).tolist()
            raw = np.array(encoded.ids, "<u4").tobytes()
            new = {w: raw[4 * a:4 * b] for w, a, b in zip(easy, froms, tos, strict=True)}
            if len(self.known) + len(new) > REMEMBERED:
                self.known = dict(islice(self.known.items(), REMEMBERED // 2))
            self.known.update(new)
            found |= new
        return found

    def ids(self, text: str) -> bytes:
        """The text's ids."""
        if UNSAFE.search(text):
            return self.whole(text)
        # Every word but the first has its space before it: the text is cut there, then the space is put back.
        words = text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]
        ids = list(map(self.known.get, words))
        if None in ids:
            new = self._learn(list({w for w, known in zip(words, ids, strict=True) if known is None}))
            ids = [new[w] if known is None else known for w, known in zip(words, ids, strict=True)]
        return b"".join(ids)


# How byte-level models split texts into words.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary with each piece as bytes.

    Its file writes printable bytes as their Latin-1 character, and the others, in order, as the characters
    from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    return {bytes(map(byte.__getitem__, piece)): rank for piece, rank in vocabulary.items()}


class ByteMemory(Memory):
    """The same for byte-level models whose ids follow the order of merges; several times faster with new words."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        special = {token["content"] for token in content["added_tokens"]}
        pieces = {piece: rank for piece, rank in content["model"]["vocab"].items() if piece not in special}
        self.encode = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=byte_ranks(pieces),
                                        special_tokens={}).encode_ordinary
        self.known = {}

    @classmethod
    def fits(cls, definition: str) -> bool:
        """Whether the model splits texts at bytes and words as usual, and its ids follow the order of merges."""
        content = json.loads(definition)
        words, model = content["pre_tokenizer"] or {}, content["model"]
        if words.get("type") != "ByteLevel" or not words.get("use_regex", True) or words.get("add_prefix_space"):
            return False
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model.get("merges", ())]
        return content["normalizer"] is None and merged == sorted(merged)

    def whole(self, text: str) -> bytes:
        ids = self.encode(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        found = {w: self.whole(w) for w in words}
        if len(self.known) + len(found) > REMEMBERED:
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        self.known.update((w, ids) for w, ids in found.items() if len(w) <= LONGEST)
        return found


_memories: dict[str, Memory] = {}


def memory(definition: str) -> Memory:
    """The worker's memory for this tokenizer, kept between tasks."""
    if definition not in _memories:
        _memories[definition] = (ByteMemory if ByteMemory.fits(definition) else Memory)(definition)
    return _memories[definition]


def definition(path: str) -> str:
    """A tokenizer file's content, which jobs send to the executors with their code."""
    return Path(path).read_text(encoding="utf-8")
