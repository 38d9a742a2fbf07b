"""Encode texts with a merge-type piece vocabulary, exactly as its merges would, and decode them again.

Merging a whole text pair by pair is slow. An encoding can be checked more cheaply: it is the right one if
each two neighbours, put together and merged anew, come apart at the same place. So a text takes the longest
piece at each place, which an automaton finds, and a shorter one where it doesn't fit the piece before. If
none fits, the search goes back by one piece; a bit for each place remembers that nothing goes on from there.
"""

from __future__ import annotations

import pickle
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Stands for a blank in the pieces.
BLANK = "▁"
#: What an id without a text of its own decodes to.
UNKNOWN_TEXT = " ⁇ "
#: Words, and pairs of pieces, that a worker remembers. It only saves time.
REMEMBERED = 300_000


class Vocabulary(NamedTuple):
    """A piece vocabulary: texts and scores by id, the ids of the 256 bytes, and ids that decode to nothing or to a mark."""

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    silent: list[int]
    unknown: int


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model file of the merge type."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    return Vocabulary([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], [i for i in ids if model.is_byte(i)],
                      [i for i in ids if model.is_control(i)], model.unk_id())


class PieceIds(dict):
    """Ids of the words of texts by word, blanks before a word included; a new word is encoded when asked for."""

    def __init__(self, vocabulary: Vocabulary):
        from ahocorasick import Automaton

        super().__init__()
        self.byte_ids = vocabulary.byte_ids
        special = {*vocabulary.byte_ids, *vocabulary.silent, vocabulary.unknown}
        self.pieces = vocabulary.pieces
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if i not in special}
        self.codes = {piece: array("i", [i]).tobytes() for piece, i in self.ids.items()}.__getitem__
        self.scores = {piece: vocabulary.scores[i] for piece, i in self.ids.items() if len(piece) > 1}
        self.longest = Automaton()
        for piece in self.ids:
            self.longest.add_word(piece, piece)
        self.longest.make_automaton()
        self.letters = {x for x in self.ids if len(x) == 1}
        #: The next shorter piece that a piece begins with.
        self.shorter = {x: next((x[:n] for n in range(len(x) - 1, 0, -1) if x[:n] in self.ids), None) for x in self.ids}
        # No merge crosses a place whose two letters stand together in no piece.
        self.together = {piece[i:i + 2] for piece in self.scores for i in range(len(piece) - 1)}
        apart = all(x == BLANK * 2 or x[1] != BLANK for x in self.together) and not any("\n" in x for x in self.together)
        self.word = re.compile(rf"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n" if apart else r"(?s).+")
        self.fitting: dict[tuple[str, str], str | None] = {}
        self.before: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of ``text``, by merging the pair with the best score again and again, the first of equals."""
        score, never = self.scores.get, -np.inf
        parts = list(text)
        scores = [score(a + b, never) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > never:
            i = scores.index(best)
            parts[i] += parts.pop(i + 1)
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], never)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], never)
        return parts

    def fit(self, left: str, piece: str | None) -> str | None:
        """The longest piece that ``piece`` begins with and that stays apart from ``left`` when both are merged."""
        start = piece
        while piece and left[-1] + piece[0] in self.together and self.merged(left + piece) != [left, piece]:
            piece = self.shorter[piece]
        if len(self.fitting) > REMEMBERED:
            self.fitting.clear()
        self.fitting[left, start] = piece
        return piece

    def split(self, word: str) -> list[str]:
        """The pieces of a word whose letters all have pieces, by the search with steps back."""
        found, place, failed, size = [], 0, 0, len(word)
        longest, shorter, fitting = self.longest.iter_long, self.shorter, self.fitting
        matches = longest(word)  # goes on to the next place as long as its pieces are taken whole
        left, piece = "", next(matches)[1]
        whole = piece
        while True:
            while piece:
                if left:
                    pair = left, piece
                    piece = fitting[pair] if pair in fitting else self.fit(left, piece)
                    if not piece:
                        break
                if not failed >> place + len(piece) & 1:
                    break
                piece = shorter[piece]
            if piece:
                found.append(piece)
                place += len(piece)
                if place == size:
                    return found
                if piece is not whole:
                    matches = longest(word, place)
                left, whole = piece, next(matches)[1]
                piece = whole
            else:
                failed |= 1 << place
                piece = found.pop()
                place -= len(piece)
                left, piece, whole = found[-1] if found else "", shorter[piece], None

    def __missing__(self, word: str) -> bytes:
        if word in self.before:
            ids = self.before[word]
        elif len(word) > 1 and word[-2:] not in self.together:
            ids = self[word[:-1]] + self[word[-1]]
        elif self.letters.issuperset(word):
            ids = b"".join(map(self.codes, self.split(word)))
        elif len(word) == 1:
            ids = array("i", [self.byte_ids[x] for x in word.encode()]).tobytes()
        else:  # No piece has a letter that is not a piece itself, so such letters stand alone.
            ids = b"".join(self["".join(part)] for known, group in groupby(word, self.letters.__contains__)
                           for part in ([group] if known else group))
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, four bytes each. An empty text has none."""
        if len(self) > REMEMBERED:  # words in use come back from the last generation
            self.before = dict(self)
            self.clear()
        words = self.word.findall(BLANK + text.replace(" ", BLANK)) if text else []
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> PieceIds:
    return PieceIds(pickle.loads(vocabulary))


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the ids of every row's whole text as an array.

    A null or empty text has no ids. Repeated rows, null keys and other columns are left as they are; a column
    that has the new one's name is replaced. An empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(vocabulary))
    others = [c for c in docs.columns if c != ids]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                rows = whole.slice(start, 500)
                found = [encoder.encode(x or "") for x in rows.column(text).to_pylist()]
                ends = np.cumsum([0, *[len(x) // 4 for x in found]])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "i4")))
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in others], lists], names=[*others, ids])

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != ids)
    return docs.mapInArrow(encoded, f"{kept}`{ids}` array<int>")


def decode(rows: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text that every row's ids stand for.

    The blank that an encoder puts before a text is taken off. Bytes that are no UTF-8 become U+FFFD each. A null
    or empty array gives an empty text. Null ids inside an array count as unknown; an id outside of the vocabulary
    raises. A column that has the new one's name is replaced. An empty table stays empty.
    """
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)
    others = [c for c in rows.columns if c != text]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        parts = [x.replace(BLANK, " ").encode() for x in known.pieces]
        silent = set(known.silent)
        for i in silent:
            parts[i] = b""
        parts[known.unknown] = UNKNOWN_TEXT.encode()
        for byte, i in enumerate(known.byte_ids):
            parts[i] = bytes([byte])
        parts = pa.array(parts, pa.binary())
        blank = {i for i, piece in enumerate(known.pieces) if piece[:1] == BLANK}

        def readable(joined: bytes, own: pa.Array) -> str:
            if joined[:1] == b" " and next(i for x in own if (i := x.as_py()) not in silent) in blank:
                joined = joined[1:]
            # Python marks each byte that is no UTF-8 by a code of this range.
            return re.sub("[\udc80-\udcff]", "\ufffd", joined.decode(errors="surrogateescape"))

        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                lists = batch.column(ids).fill_null([])
                flat, starts = lists.flatten().fill_null(known.unknown), pc.subtract(lists.offsets, lists.offsets[0])
                joined = pc.binary_join(pa.ListArray.from_arrays(starts, parts.take(flat)), b"")
                texts = [readable(x, flat.slice(i)) for x, i in zip(joined.to_pylist(), starts.to_pylist())]
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], pa.array(texts, pa.string())], names=[*others, text])

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != text)
    return rows.mapInArrow(decoded, f"{kept}`{text}` string")

