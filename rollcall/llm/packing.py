"""Pack tokenized documents into sequences of one length: concatenate, then cut.

The first pass tokenizes and writes each document with the tokens that its task wrote before it. The
tasks' totals, one number for each task, are summed up in order and give every document its place in
one endless row of tokens. The second pass cuts that row into windows. A document that crosses a
border leaves a piece on either side; only the last sequence needs padding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import work_dir
from rollcall.sources.sinks import keep_as_table

#: Words whose ids a worker remembers. It only saves time: words beyond it are tokenized again.
REMEMBERED_WORDS = 400_000
#: Python takes these for white space, but tokenizers keep them.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORD = re.compile(rf"[\S{SEPARATORS}]+")


class WordIds(dict):
    """Ids of words, four bytes each, for tokenizers that drop white space; a new word is tokenized when asked for.

    Such a tokenizer gives a text the ids of its words one after another. Most new words are letters alone,
    perhaps before a stop or comma. If the tokenizer cleans letters one by one and cuts off the mark, as is
    tried out at the start, such a word's ids come from the vocabulary's merges alone.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.letters: dict[str, str | None] = {}
        self.direct = all(self._merged(word[:-1]) + self._whole(".") == self._whole(word) for word in ("Word.", "Élève."))

    def _whole(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _letter(self, letter: str) -> str | None:
        """The letter as the vocabulary spells it; None if it is not one piece."""
        if letter not in self.letters:
            clean = self.tokenizer.normalizer.normalize_str(letter) if self.tokenizer.normalizer else letter
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(clean) if self.tokenizer.pre_tokenizer else []
            self.letters[letter] = pieces[0][0] if len(pieces) == 1 else None
        return self.letters[letter]

    def _merged(self, word: str) -> bytes:
        letters = [self._letter(x) for x in word]
        if None in letters:
            return self._whole(word)
        return array("I", [token.id for token in self.tokenizer.model.tokenize("".join(letters))]).tobytes()

    def __missing__(self, word: str) -> bytes:
        bare = word[:-1] if word[-1] in ".," else word
        if not (self.direct and bare.isalpha() and is_normalized("NFC", bare)):
            ids = self._whole(word)
        elif bare is not word:
            ids = self[bare] + self[word[-1]]
        else:
            ids = self._merged(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        words = WORD.findall(text) if any(x in text for x in SEPARATORS) else text.split()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordIds:
    return WordIds(definition)


def tokenize(docs: DataFrame, definition: str, end_id: int, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``ids`` (binary, 4 bytes each) that end in ``end_id``.

    Adds ``n_ids``, the task's number ``task`` and the ids that the task gave ``before`` this row. A
    null text has the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    others = [c for c in docs.columns if c != text]
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before, known = TaskContext.get().partitionId(), 0, _tokenizer(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                rows = whole.slice(start, 500)
                texts = ["" if t is None else t for t in rows.column(text).to_pylist()]
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                ids = [known.encode(x) + end for x in texts]
                sizes = np.array([len(x) // 4 for x in ids], "i8")
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [*[rows.column(c) for c in others], pa.array(ids, pa.binary()), pa.array(sizes),
                     pa.array(np.full(len(ids), task, "i8")), pa.array(starts)],
                    names=[*others, "ids", "n_ids", "task", "before"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text)
    return docs.mapInArrow(encode, f"{kept}, ids binary, n_ids long, task long, before long")


def pack(spark: SparkSession, docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 4096,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences of ``length`` ids.

    Returns a row per piece: the document's key, ``start`` (its ids before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and the piece's ``ids`` (binary, little-
    endian unsigned 32-bit). Ordered by offset, a sequence's pieces have no gap. Every document has at
    least its end id, also with a null or empty text. Rows that repeat a key or have none are packed
    each on their own. Other columns are ignored. An empty table gives no pieces. All sequences but the
    last are full.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    tokens = keep_as_table(spark, tokenize(rows, definition, end_id), f"{work_dir(spark, 'packing')}/tokens")
    # One number for each task of the first pass.
    totals = tokens.groupBy("task").agg(F.sum("n_ids").alias("n")).orderBy("task").collect()
    bases = dict(zip([r.task for r in totals], accumulate([r.n for r in totals], initial=0)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            task, before, n = (batch.column(c).to_numpy() for c in ("task", "before", "n_ids"))
            first = before + np.array([bases[t] for t in task.tolist()], "i8")
            pieces = (first + n - 1) // length - first // length + 1
            row = np.repeat(np.arange(len(n)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = first[row] // length + nth
            begin = np.maximum(first[row], sequence * length)
            end = np.minimum(first[row] + n[row], (sequence + 1) * length)
            start = begin - first[row]
            ids = batch.column("ids")
            parts, last, view = [], -1, b""
            for r, a, b in zip(row.tolist(), (4 * start).tolist(), (4 * (start + end - begin)).tolist()):
                if r != last:
                    last, view = r, memoryview(ids[r].as_buffer())
                parts.append(view[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(end - begin),
                 pa.array(n[row]), pa.array(sequence), pa.array(begin - sequence * length),
                 pa.array(parts, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "task", "before", "n_ids", "ids").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
