"""Find licence statements in texts with a table of signature rules.

A text is reduced to its words. Rules are tried only where their keyword occurs. Each rule is a regular
expression over the words; it gives places, a label and a confidence. A place inside another gives way to
the longer one. Places that overlap only in part all count, since each may name a licence of its own.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.session import work_dir
from rollcall.sources.sinks import keep_as_table

#: Runs of ASCII characters other than digits and lower-case letters separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    confidence: float


#: Phrases that count wherever their words stand one after another, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Labels and the licences' names as patterns over words.
NAMES = {
    "mit": "(mit|expat)",
    "mit-0": "mit (0|no attribution)",
    "apache-1-1": "apache( software)?( license)?( version)? 1 1",
    "apache-2": "apache( software)?( license)?( version)? 2( 0)?",
    "bsd-2-clause": "(bsd 2 clause|2 clause bsd|simplified bsd|freebsd)",
    "bsd-3-clause": "(bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)",
    "bsd-4-clause": "(bsd 4 clause|4 clause bsd|original bsd)",
    "gpl-2": "(gnu general public license|gnu gpl|gpl)( version| v)? ?v?2( 0)?( only| or later)?",
    "gpl-3": "(gnu general public license|gnu gpl|gpl)( version| v)? ?v?3( 0)?( only| or later)?",
    "lgpl-2-1": "(gnu lesser general public license|gnu lgpl|lgpl)( version| v)? ?v?2 1( only| or later)?",
    "lgpl-3": "(gnu lesser general public license|gnu lgpl|lgpl)( version| v)? ?v?3( 0)?( only| or later)?",
    "agpl-3": "(gnu affero general public license|gnu agpl|agpl)( version| v)? ?v?3( 0)?( only| or later)?",
    "gfdl-1-3": "(gnu free documentation license|gfdl)( version| v)? ?1 3( only| or later)?",
    "mpl-1-1": "(mozilla public license|mpl)( version| v)? ?1 1",
    "mpl-2": "(mozilla public license|mpl)( version| v)? ?2( 0)?",
    "epl-1": "(eclipse public license|epl)( version| v)? ?1( 0)?",
    "epl-2": "(eclipse public license|epl)( version| v)? ?2( 0)?",
    "eupl-1-2": "(european union public licence|eupl)( version| v)? ?1 2",
    "cddl-1": "(common development and distribution license|cddl)( version)? 1( 0)?",
    "cc0-1": "cc0( 1 0)?( universal)?",
    "cc-by": "(creative commons attribution|cc by)( [1-4] [05])?( international| unported)?",
    "cc-by-sa": "cc by sa( [1-4] [05])?",
    "cc-by-nd": "cc by nd( [1-4] [05])?",
    "cc-by-nc": "cc by nc( [1-4] [05])?",
    "cc-by-nc-sa": "cc by nc sa( [1-4] [05])?",
    "cc-by-nc-nd": "cc by nc nd( [1-4] [05])?",
    "isc": "isc",
    "zlib": "zlib( libpng)?",
    "unlicense": "(the )?unlicense",
    "bsl-1": "(boost software license|boost|bsl)( version)?( 1 0)?",
    "busl-1-1": "(business source license|busl)( version)?( 1 1)?",
    "artistic-1": "artistic( license)? 1( 0)?",
    "artistic-2": "artistic( license)? 2( 0)?",
    "psf-2": "(python software foundation|psf)( license)?( version)?( 2( 0)?)?",
    "postgresql": "postgresql",
    "php-3": "php( license)?( version)? 3( 0[01]?)?",
    "ruby": "ruby",
    "wtfpl": "wtfpl( version 2)?",
    "ofl-1-1": "(sil open font license|ofl)( version)?( 1 1)?",
    "odbl-1": "(open database license|odbl)( version| v)?( 1 0)?",
    "odc-by-1": "(open data commons attribution|odc by)( 1 0)?",
    "ms-pl": "(microsoft public|ms pl)",
    "ms-rl": "(microsoft reciprocal|ms rl)",
    "upl-1": "(universal permissive license|upl)( version| v)?( 1 0)?",
    "osl-3": "(open software license|osl)( version| v)? ?3( 0)?",
    "afl-3": "(academic free license|afl)( version| v)? ?3( 0)?",
    "ecl-2": "(educational community license|ecl)( version| v)? ?2( 0)?",
    "ncsa": "(university of illinois )?ncsa( open source)?",
    "openssl": "openssl",
    "vim": "vim",
}

#: How statements name a licence, from the most certain to the least. Each has a word that is looked for first.
STATEMENTS = [
    ("spdx", "spdx license identifier NAME", 1.0),
    ("licensed", "(dual )?licensed (to you )?under( the)?( terms of the)? NAME( licen[cs]e)?", 0.95),
    *[(f"{verb} {link}", f"{verb} {link}( the)?( terms of the)? NAME( licen[cs]e)?", 0.9)
      for verb in ("released", "distributed", "published", "available", "provided", "redistributed", "covered")
      for link in ("under", "by")],
    ("licen", "(see|read|accept|subject to|according to|governed by)( the)? NAME licen[cs]e", 0.8),
    ("licen", "licen[cs]e( is)?( the)? NAME", 0.7),
    ("licen", "NAME licen[cs]e", 0.6),
]

#: Labels whose names also mean an organisation or a program. After "by" they need the word licence.
AMBIGUOUS = {"mit", "apache-1-1", "apache-2", "isc", "zlib", "bsl-1", "psf-2", "postgresql", "php-3", "ruby", "ncsa", "openssl", "vim"}

#: Wording of the licences themselves: label, the part that is looked for first and the passage.
GNU = "gnu{} general public license as published by the free software foundation( either)? version {}"
WORDINGS = [
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsl-1", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("isc", "hereby granted", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-3-clause", "neither the name", "neither the name of( [^ ]+){1,20} may be used to endorse or promote products derived from this software"),
    ("zlib", "held liable", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("mpl-2", "source code form", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("gpl-2", "gnu general", GNU.format("", 2)), ("gpl-3", "gnu general", GNU.format("", 3)),
    ("lgpl-2-1", "gnu lesser", GNU.format(" lesser", "2 1")), ("lgpl-3", "gnu lesser", GNU.format(" lesser", 3)),
    ("agpl-3", "gnu affero", GNU.format(" affero", 3)),
]


def named(label: str, word: str, statement: str) -> str:
    """A statement's pattern with the label's name in it."""
    if word.endswith(" by") and label in AMBIGUOUS:
        statement = statement.replace("( licen[cs]e)?", " licen[cs]e")
    return statement.replace("NAME", NAMES[label])


RULES = [Rule(label, phrase, phrase, 1.0) for phrase, label in PHRASES.items()]
RULES += [Rule(label, word, passage, 1.0) for label, word, passage in WORDINGS]
RULES += [Rule(label, word, named(label, word, statement), confidence) for label in NAMES for word, statement, confidence in STATEMENTS]
RULES += [
    Rule("public-domain", "public domain", "(dedicated|released|placed)( in| into| to)( the)? public domain", 0.8),
    Rule("all-rights-reserved", "all rights", "all rights( are)? reserved", 0.6),
    Rule("proprietary", "proprietary", "proprietary and confidential", 0.6),
]


def blanks(text: Column) -> Column:
    """Number of blanks, which is the number of words where each follows a blank."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def detections(words: Column, rules: list[Rule]) -> Column:
    """Per rule that matches: its label, confidence and the words before and in each of its places.

    ``words`` has one blank before each word and one at the end. A place takes the blank before it, so that
    the next place can follow at once.
    """
    def literal(i: int, r: Rule) -> Column:
        return F.struct(F.lit(i).alias("rule"), F.lit(r.label).alias("label"), F.lit(f" {r.pattern}(?= )").alias("pattern"),
                        F.lit(r.confidence).alias("confidence"))

    # Each keyword is looked for once, however many rules share it.
    table = F.array(*[F.struct(F.lit(word).alias("keyword"),
                               F.array(*[literal(i, r) for i, r in enumerate(rules) if r.keyword == word]).alias("rules"))
                      for word in sorted({r.keyword for r in rules})])

    def places(rule: Column) -> Column:
        gaps = F.transform(F.split(words, rule["pattern"]), blanks)
        widths = F.transform(F.regexp_extract_all(words, rule["pattern"], F.lit(0)), blanks)
        return F.struct(rule["rule"].alias("rule"), rule["label"].alias("label"), rule["confidence"].alias("confidence"),
                        F.arrays_zip(gaps.alias("gap"), widths.alias("width")).alias("places"))

    tried = F.flatten(F.transform(F.filter(table, lambda group: F.contains(words, group["keyword"])), lambda group: group["rules"]))
    return F.filter(F.transform(tried, places), lambda found: F.size(found["places"]) > 1)


def scan(spark: SparkSession, docs: DataFrame, rules: list[Rule] | None = None, phrases: int = len(PHRASES),
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence statements of every text.

    The first ``phrases`` rules are plain phrases: all their places count, also where another rule's place
    covers them. Returns (key, ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``) for the
    phrases, and ``labels`` and ``score`` for all statements that remain after overlaps are resolved, with
    ``places``: label, first and last word and confidence of each. Words count from 0; the score is the
    highest confidence of those that remain, 0 without a statement.

    A null text is an empty one: no words, empty labels, null places of phrases. Rows with a null or repeated
    key are scanned each on their own. Other columns are ignored. An empty table gives an empty one.
    """
    rules = RULES if rules is None else rules
    folder = work_dir(spark, "licenses")
    # Letters beyond ASCII are part of words in either case, so the common lower-casing does here.
    lower = F.lower(F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(F.col(key).alias("doc"), F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), SEPARATORS, " ").alias("words"))
    hints = sorted({r.keyword for r in rules})
    hinted = F.exists(F.array(*map(F.lit, hints)), lambda hint: F.contains("words", hint))
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "doc", (blanks(F.col("words")) - 1).cast("long").alias("n_words"),
                       F.when(hinted, detections(F.col("words"), rules)).alias("found"))
    rows = keep_as_table(spark, rows, f"{folder}/found")

    steps = (rows.select("row", F.explode("found").alias("f"))
             .select("row", "f.rule", "f.label", "f.confidence", F.posexplode("f.places").alias("nth", "p")))
    before = Window.partitionBy("row", "rule").orderBy("nth")
    places = (steps.withColumn("start", F.sum(F.col("p.gap")).over(before)
                               + F.coalesce(F.sum(F.col("p.width")).over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .where("p.width is not null").withColumn("end", F.col("start") + F.col("p.width")))
    order = Window.partitionBy("row").orderBy("start", F.desc("end"), F.desc("confidence"), "rule")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    places = places.withColumn("inside", F.coalesce(reached >= F.col("end"), F.lit(False)))
    kept = ~F.col("inside")
    base = F.col("rule") < phrases
    found = places.groupBy("row").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        F.sort_array(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        F.sort_array(F.collect_set(F.when(base | kept, F.col("label")))).alias("labels"),
        F.max(F.when(base | kept, F.col("confidence"))).alias("score"),
        F.sort_array(F.collect_list(F.when(kept, F.struct("start", "end", "label", "confidence")))).alias("places"))
    return (rows.select("row", F.col("doc").alias(key), "n_words").join(found, "row", "left").drop("row")
            .withColumns({"n_base": F.coalesce("n_base", F.lit(0)), "score": F.coalesce("score", F.lit(0.0)),
                          "base_labels": F.coalesce(F.array_join("base_labels", ","), F.lit("")),
                          "labels": F.coalesce(F.array_join("labels", ","), F.lit(""))}))
