"""Stored stream versions, CSV exports and the terms of imported text."""

import csv
import glob
import gzip
import json
from pathlib import Path

from talentrank.config import TextModelParams
from talentrank.operators.text_model import document_terms
from talentrank.sources.exports import export_candidates, write_csv


def test_csv_values_survive(spark, scratch_dir):
    # Made up for the test: padding, quotes, separators and line breaks.
    rows = [("  Ana  ", 'say "hi"'), ("a,b", "two\nlines"), ("back\\slash", 'ends with \\"')]
    write_csv(spark.createDataFrame(rows, "name string, note string").coalesce(1), f"{scratch_dir}/out")
    with open(glob.glob(f"{scratch_dir}/out/part-*")[0], newline="") as file:
        assert list(csv.reader(file)) == [["name", "note"], *map(list, rows)]


def test_terms_are_runs_of_word_characters(spark):
    params = TextModelParams(min_n=1, max_n=1, max_terms=10, max_doc_share=1.0, stop_words=frozenset())
    docs = spark.createDataFrame([(1, "Node.js, 'SQL' problem-solving c++")], "id long, text string")
    assert {r.term for r in document_terms(docs, "id", "text", params).collect()} == {"node", "js", "sql", "problem", "solving"}


def test_exported_candidates_are_compressed_and_whole(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 'a "b", c', ["sql", "R"]), (2, None, [])], "candidate_id long, major string, skills_list array<string>")
    want = [(1, 'a "b", c', '["sql","R"]'), (2, None, "[]")]
    assert sorted(map(tuple, export_candidates(rows, scratch_dir).collect())) == want
    files = {kind: list(Path(scratch_dir, f"candidates_{kind}").glob("part-*")) for kind in ("csv", "json")}
    assert all(f.name.endswith(f".{kind}.gz") for kind, found in files.items() for f in found)
    read = spark.read.csv(f"{scratch_dir}/candidates_csv", header=True, escape='"')
    assert sorted((int(r.candidate_id), r.major, r.skills_list) for r in read.collect()) == want
    lines = [json.loads(line) for f in files["json"] for line in gzip.open(f, "rt", encoding="utf-8")]
    assert sorted((r["candidate_id"], r["major"], r["skills_list"]) for r in lines) == want
