"""Tell the language of texts from their words, and from parts of words where a word is unknown.

A word known from labelled texts is scored by its frequency in each language. An unknown word is split
into character n-grams, longest first; each place falls back to shorter n-grams until one is known.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import work_dir
from rollcall.sources.sinks import keep_as_table

UNKNOWN = "und"
#: Letters of an n-gram at most.
LONGEST = 4
LETTERS = re.compile(r"[^\W\d_]+")


class LanguageModel:
    """Log frequencies per language of words and of character n-grams, as rows of one table.

    ``languages`` fixes the order of the scores. ``words`` and ``grams`` map a text to its counts per
    language; n-grams of a word include its borders, written as blanks.
    """

    def __init__(self, languages: list[str], words: dict[str, np.ndarray], grams: dict[str, np.ndarray]):
        self.languages = languages
        self.words, self.grams, parts = {}, {}, [np.zeros((0, len(languages)))]
        groups = [(self.words, words)]
        groups += [(self.grams, {g: c for g, c in grams.items() if len(g) == n}) for n in range(1, LONGEST + 1)]
        for place, counts in groups:
            if counts:
                place.update(zip(counts, range(sum(map(len, parts)), sum(map(len, parts)) + len(counts))))
                table = np.array(list(counts.values()), "f8")
                parts.append(np.log10((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table))))
        self.logs = np.concatenate(parts)

    def parts(self, word: str) -> list[int]:
        """Rows of the longest known n-gram at each place of an unknown word."""
        framed, known, found = f" {word} ", self.grams.get, []
        for at in range(len(framed) - 1):
            gram = framed[at:at + LONGEST]
            while gram and (row := known(gram)) is None:
                gram = gram[:-1]
            if gram:
                found.append(row)
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language of a whole text and its share of the probability.

        A known word counts with its log frequency, an unknown one with the mean over its n-grams.
        """
        if text is None or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        words = LETTERS.findall(text.lower())
        rows = np.fromiter(map(self.words.get, words, repeat(-1)), "i8", len(words))
        total = self.logs[rows[rows >= 0]].sum(axis=0)
        guessed, weights = [], []
        for at in np.flatnonzero(rows < 0).tolist():
            if found := self.parts(words[at]):
                guessed += found
                weights += [1 / len(found)] * len(found)
        if guessed:
            total = total + np.array(weights) @ self.logs[guessed]
        share = 10.0 ** (total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(share[best] / share.sum())


def learn(spark: SparkSession, labelled: DataFrame, max_docs: int = 8_000, min_count: int = 2, key: str = "doc_id",
          text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit a model on about ``max_docs`` labelled texts, shared evenly among the languages.

    Languages with fewer texts than their share are used whole. The texts are picked by the hash of their
    key, so the model is the same on every run. All their words and n-grams that occur ``min_count`` times are
    learnt, so ``max_docs`` alone bounds the model. Rows without a language or text teach nothing.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], {}, {})
    rate = F.create_map(*[F.lit(x) for c in languages for x in (c, min(1.0, max_docs / len(languages) / counts[c]))])
    place = F.shiftrightunsigned(F.xxhash64(F.lit("pick"), F.col(key)), 11) / float(1 << 53)
    picked = rows.where(place < rate[F.col(lang)])
    bare = F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")
    words = (picked.select(F.col(lang).alias("lang"), F.explode(F.split(bare, " ")).alias("piece"))
             .where("piece <> ''").groupBy("lang", "piece").agg(F.count("*").alias("n")))
    words = keep_as_table(spark, words, f"{work_dir(spark, 'language')}/words")
    framed = F.concat(F.lit(" "), F.col("piece"), F.lit(" "))
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LONGEST)), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(framed) - n + 1, F.lit(1))), lambda at: F.substring(framed, at, n))))
    grams = words.select("lang", F.explode(grams).alias("piece"), "n").groupBy("lang", "piece").agg(F.sum("n").alias("n"))

    def table(counted: DataFrame) -> dict[str, np.ndarray]:
        each = [F.sum(F.when(F.col("lang") == c, F.col("n")).otherwise(0)).alias(f"n{i}") for i, c in enumerate(languages)]
        known = counted.groupBy("piece").agg(F.sum("n").alias("n"), *each).where(F.col("n") >= min_count).orderBy("piece")
        return {r[0]: np.array(r[2:], "f8") for r in known.collect()}

    return LanguageModel(languages, table(words), table(grams))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from the whole text alone.

    A null text or one without a letter gets ``und`` and score 0, as does every text when the model knows
    no language. All other columns stay; existing ones of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                          names=["lang_pred", "score"])

    # Only the text goes to Python, and only the result comes back.
    docs = docs.drop("lang_pred", "score")
    return docs.withColumn("_language", predict(F.col(text))).select(
        *[f"`{c}`" for c in docs.columns], "_language.lang_pred", "_language.score")
