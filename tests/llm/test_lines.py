"""Line dedup against a brute-force version over all lines."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from rollcall.llm import jobs, lines

BLANKS = " \t\n\x0b\x0c\r"


def brute(docs, min_docs=5, min_chars=40):
    """(n_lines, n_dropped, kept text) by document, for unique keys."""
    def key(line):
        return line.strip(BLANKS).encode().lower()

    holders = defaultdict(set)
    for doc, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in docs.items():
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(key(x).decode()) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc]
        out[doc] = (len(all_lines), len(all_lines) - len(kept), "\n".join(kept))
    return out


def test_documents_match_brute_force(spark, small_dir):
    docs = {r.doc_id: r.text for r in jobs.read(spark, small_dir, "documents").collect()}
    want = {d: (n, gone, hashlib.sha256(t.encode()).hexdigest()) for d, (n, gone, t) in brute(docs).items()}
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in jobs.repeated_line_report(spark, small_dir).collect()}
    assert got == want and any(gone for _, gone, _ in want.values())


def test_made_up_lines(spark):
    long_line = "A Line That Many Documents Share, Éver and éver again"
    rows = {i: f"own {i}\n  {long_line if i % 2 else long_line.replace('L', 'l')}\t\r\nshort" for i in range(6)}
    rows |= {10: f"{long_line}\n{long_line}\n", 11: None, 12: "", 13: "\n\n", 14: "x" * 39, 15: long_line.replace("É", "é")}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string").withColumn("line", F.lit(1))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in lines.dedup_lines(spark, docs).collect()}
    assert got == brute(rows)
    assert got[10] == (3, 0, rows[10]) and got[3] == (3, 1, "own 3\nshort")


def test_runs_are_merged_and_give_the_same_answer(spark, small_dir, tmp_path):
    docs = jobs.read(spark, small_dir, "documents")
    want = {(r.doc_id, r.text) for r in lines.dedup_lines(spark, docs, batches=1).collect()}
    assert {(r.doc_id, r.text) for r in lines.dedup_lines(spark, docs, batches=5).collect()} == want
    runs = lines.LineRuns(spark, str(tmp_path / "runs"), fanout=2)
    for i in range(4):
        runs.add(spark.createDataFrame([(i, ["a", "b" if i % 2 else None, "a"])], "doc long, lines array<string>"))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert {tuple(r) for r in runs.repeated(2).collect()} == {("a", 3), ("b", 3)}


def test_odd_rows_and_empty_table(spark, odd_docs):
    out = lines.dedup_lines(spark, odd_docs, min_docs=3)
    assert out.count() == odd_docs.count() and set(odd_docs.columns) < set(out.columns)
    texts = {(r.doc_id, r.text) for r in out.collect()}
    assert (1, "") in texts and (None, odd_docs.where("doc_id = 6").first().text) in texts and (6, "") in texts
    assert lines.dedup_lines(spark, odd_docs.where(F.lit(False))).count() == 0
