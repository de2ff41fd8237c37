"""The stored job table against edits applied one by one in plain Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from talentrank.operators.jobs import edit_outcomes, job_documents, upsert_jobs
from talentrank.plans import inputs, job_table


def outcomes_by_hand(job_ids, edits):
    """edit_id -> (job_id, outcome, previous_edit_id), with the table as a dict of the edit behind each row."""
    table, out = dict.fromkeys(job_ids, (None, None)), {}
    for edit_id, at, job_id, title in sorted(edits):
        held = table.get(job_id)
        outcome = ("invalid" if not job_id or not title else "added" if held is None
                   else "late" if held[0] is not None and held[0] > at else "replaced")
        out[edit_id] = (job_id, outcome, held[1] if outcome in ("late", "replaced") else None)
        if outcome in ("added", "replaced"):
            table[job_id] = (at, edit_id)
    return out


def test_outcomes_equal_edits_applied_one_by_one(spark):
    rng = random.Random(3)
    day = dt.datetime(2026, 1, 1)
    # Made-up edits; one job has a third of them, and few different times make ties.
    edits = [(i, day + dt.timedelta(days=rng.randrange(12)), rng.choice(["hot", "hot", *"abcd", None, ""]), rng.choice(["T", "T", "T", "", None]))
             for i in rng.sample(range(2_000), 500)]
    frame = spark.createDataFrame(edits, "edit_id long, edited_at timestamp, job_id string, title string")
    table = spark.createDataFrame([("hot", None, None), ("a", None, None)], "job_id string, edited_at timestamp, edit_id long")
    want = outcomes_by_hand(["hot", "a"], edits)
    for block in (7, 50_000):
        got = {r.edit_id: (r.job_id, r.outcome, r.previous_edit_id) for r in edit_outcomes(table, frame, block).collect()}
        assert got == want
    assert {outcome for _, outcome, _ in want.values()} == {"invalid", "added", "late", "replaced"}


def test_runs_go_on_from_the_stored_table(spark, small_dir, scratch_dir):
    postings, edits = inputs.jobs(spark, small_dir), inputs.table(spark, small_dir, "job_edits")
    middle = edits.agg(F.percentile_approx("edit_id", 0.5)).first()[0]
    for name in ("once", "twice"):
        job_table.create_job_table(postings, f"{scratch_dir}/{name}")
    once = job_table.apply_edits(spark, edits, f"{scratch_dir}/once").collect()
    twice = [r for part in (f"edit_id <= {middle}", f"edit_id > {middle}")
             for r in job_table.apply_edits(spark, edits.where(part), f"{scratch_dir}/twice").collect()]
    assert sorted(map(repr, once)) == sorted(map(repr, twice)) and len(once) == edits.count()
    want = upsert_jobs(postings, edits)
    texts = sorted(map(repr, job_documents(want).collect()))
    for name in ("once", "twice"):
        stored = job_table.read_job_table(spark, f"{scratch_dir}/{name}")
        assert sorted(map(repr, stored.select(*want.columns).collect())) == sorted(map(repr, want.collect()))
        assert sorted(map(repr, stored.select("job_id", "processed_skills_text", "processed_full_text").collect())) == texts
