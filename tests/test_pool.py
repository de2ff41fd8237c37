"""The stored pool, ranking from a stored model, and the form export, on the smallest tables."""

import pytest
from pyspark.sql import functions as F
from talentrank.plans import cleaning_jobs, inputs
from talentrank.sources.exports import write_csv
from talentrank.sources.form_csv import FORM_HEADERS


def rows(df):
    return sorted(map(repr, df.collect()))


def test_form_export_gives_the_cleaned_table(spark, small_dir, scratch_dir):
    raw = inputs.table(spark, small_dir, "applicants")
    # Made up for the test: values that a careless CSV reader changes.
    odd = raw.limit(1).withColumns({"candidate_id": F.lit(-1).cast("bigint"), "whatsapp": F.lit("0012"), "address": F.lit(' "a",\r\nb\\ \r c "'), "major": F.lit("\\")})
    headers = [F.col(name).alias(header) for header, name in reversed(FORM_HEADERS.items())]
    write_csv(raw.unionByName(odd).select(*headers, "candidate_id"), f"{scratch_dir}/form")
    got = cleaning_jobs.clean_form_export(spark, f"{scratch_dir}/form", f"{scratch_dir}/cleaned")
    assert rows(got.where("candidate_id >= 0")) == rows(inputs.candidates(spark, small_dir))
    made_up = got.where("candidate_id = -1").first()
    assert (made_up.phone, made_up.address, made_up.major) == ("0012", ' "a",\r\nb\\ \r c "', "\\")
