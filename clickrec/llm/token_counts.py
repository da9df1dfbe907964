"""How many tokens texts have, by merging their characters as a SentencePiece BPE model does.

Only the number of pieces is worked out: a word has as many as it has characters, less one for each merge.
No piece is looked up by id, and no list of tokens is built.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

# What the model has in place of a space.
SPACE = "▁"
# Words remembered per Python worker, and the longest of them. Once full, the later half is forgotten.
REMEMBERED = 1_000_000
LONGEST = 64


def pieces_of(word: str, ranks: dict[str, float]) -> int:
    """Pieces left of ``word`` once no two neighbours form a piece of ``ranks``.

    The neighbours with the lowest rank merge first, the leftmost of equal ones. A character that is no
    piece itself counts as its UTF-8 bytes. Symbols are named by where they start: ``end`` links each to
    the next one, ``before`` holds the start of the symbol that ends at a place.
    """
    size = len(word)
    end, before = [*range(1, size + 1), 0], list(range(-1, size))
    pairs = [(ranks[word[i:i + 2]], i, i + 1, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapify(pairs)
    merges = 0
    while pairs:
        _, first, second, stop = heappop(pairs)
        if end[first] != second or end[second] != stop:
            continue  # one of the two has merged with another symbol since
        end[first], end[second], before[stop] = stop, 0, first
        merges += 1
        if first and (rank := ranks.get(word[before[first]:stop])) is not None:
            heappush(pairs, (rank, before[first], first, stop))
        if stop < size and (rank := ranks.get(word[first:end[stop]])) is not None:
            heappush(pairs, (rank, first, stop, end[stop]))
    unknown = [c for i, c in enumerate(word) if end[i] == i + 1 and c not in ranks]
    return size - merges + sum(len(c.encode()) - 1 for c in unknown)


class Counter:
    """Counts the pieces of whole texts, remembering those of each distinct word."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        if not any(map(self.model.is_byte, ids)) or any(map(self.model.is_unused, ids)):
            raise ValueError("only models that spell unknown characters in bytes, and use all their pieces, are supported")
        special = (self.model.is_byte, self.model.is_control, self.model.is_unknown)
        self.ranks = {self.model.id_to_piece(i): -self.model.get_score(i) for i in ids if not any(is_(i) for is_ in special)}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ranks):
            raise ValueError("only models whose pieces have no space after another character are supported")
        # No piece reaches over the start of a word, or holds one of these characters beside another.
        joined = set("".join(piece for piece in self.ranks if len(piece) > 1))
        alone = "".join(re.escape(c) for c in map(chr, range(32)) if c not in joined)
        self.words = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]" if alone else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, int] = {}

    def _learn(self, word: str) -> int:
        count = pieces_of(word, self.ranks)
        if len(word) <= LONGEST:
            if len(self.known) >= REMEMBERED:
                self.known = dict(islice(self.known.items(), REMEMBERED // 2))
            self.known[word] = count
        return count

    def count(self, text: str) -> int:
        """The number of the text's tokens."""
        words = self.words.findall(self.model.normalize(text)) if text else []
        counts = list(map(self.known.get, words))
        if None in counts:
            return sum(self.known.get(w) or self._learn(w) for w in words)
        return sum(counts)


_counters: dict[bytes, Counter] = {}


def _counted(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    if model not in _counters:  # kept between the worker's tasks
        _counters[model] = Counter(model)
    count = _counters[model].count
    for batch in batches:
        found = np.fromiter((count(t.as_py() or "") for t in batch.column("text")), np.int64, batch.num_rows)
        yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(found)],
                              ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``, in one pass without a shuffle.

    n_bytes is the text's size in UTF-8; n_tokens is what the SentencePiece model at ``model_path`` makes
    of the whole text, without start and end tokens. A null or empty text has neither bytes nor tokens.
    Texts of any length are counted whole, word by word. Rows that share a doc_id are counted one by one,
    a null doc_id stays null, and other columns are not read.
    """
    model = Path(model_path).read_bytes()
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return slim.mapInArrow(lambda batches: _counted(batches, model), "doc_id long, n_bytes long, n_tokens long")
