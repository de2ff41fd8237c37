"""Every pipeline stage on made-up odd rows: missing ids, repeated rows, and columns named like the operators' own."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHES = ["row", "doc", "version", "runs", "kept", "size", "taken", "fingerprint", "component_id", "words", "stats", "value"]


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]
    return [" ".join(rng.choices(vocabulary, k=80)) for _ in range(8)]


@pytest.fixture(scope="module")
def tables(spark, prose, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    # One source (null), so that the mix takes every word once.
    rows = [(1, prose[0]), (1, prose[0]), (1, prose[1]), (None, prose[2]), (None, prose[3]),
            (None, f"{prose[4]} {prose[5]}"), (2, None), (3, ""), (4, prose[6]), (None, None)]
    docs = spark.createDataFrame([(d, t, None, None, len(t or "")) for d, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.select("*", *[F.lit(i).alias(c) for i, c in enumerate(CLASHES)]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose[5]), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def texts(df):
    return sorted(r.text or "" for r in df.select("text").collect())


def test_stages_judge_every_row_by_itself(spark, prose, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns, name
        assert stage(spark, docs.limit(0), tables).count() == 0, name
    leak = f"{prose[4]} {prose[5]}"
    clean = sorted([prose[0], prose[1], prose[2], prose[3], prose[6]])
    assert texts(stages["near-duplicates"](spark, docs, tables)) == sorted(["", leak, *clean])
    assert texts(stages["benchmark decontamination"](spark, docs, tables)) == sorted(["", "", "", prose[0], *clean])
    mix = stages["source mix"](spark, docs, tables)
    assert len(set(mix.columns)) == len(mix.columns)
    assert texts(mix) == sorted([prose[0], leak, *clean])


def test_whole_pipeline_keeps_clean_rows(spark, prose, tables):
    assert texts(corpus_pipeline.run(spark, tables)) == sorted([prose[0], prose[1], prose[2], prose[3], prose[6]])
