"""Shortlists without shared candidates, best matches first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentrank.functions.numbers import rank_key
from talentrank.operators.ranking import top_k
from talentrank.session import cut_lineage


def assign_candidates(scores: DataFrame, n_jobs: int, places: int) -> DataFrame:
    """(job_id, rank, candidate_id, final_score): each job's `places` candidates, none of them on two lists.

    The result is that of going through all pairs (job_id, candidate_id, final_score) by score, rounded to 9 decimals,
    with ties to the larger candidate_id and then to the smaller job_id, and taking a pair if both sides are free.

    The other jobs take at most places x (n_jobs - 1) candidates, so a job never gets beyond its best places x n_jobs;
    what is left after that cut grows with the catalogue, not with the pool.  Every round takes all pairs at once that
    are their candidate's best and among the best that their job still has room for: nothing before such a pair can
    take away either side.
    """
    columns = ["job_id", "candidate_id", "final_score"]
    best_first = [rank_key(F.col("final_score")).desc(), F.col("candidate_id").desc(), "job_id"]
    of_job, of_candidate = Window.partitionBy("job_id").orderBy(*best_first), Window.partitionBy("candidate_id").orderBy(*best_first)
    left = cut_lineage(top_k(scores, ["job_id"], "final_score", places * n_jobs).select(*columns, F.lit(places).alias("room")))
    taken = left.select(*columns).limit(0)
    while not left.isEmpty():
        judged = left.withColumns({"in_job": F.row_number().over(of_job), "in_candidate": F.row_number().over(of_candidate)})
        new = cut_lineage(judged.where((F.col("in_job") <= F.col("room")) & (F.col("in_candidate") == 1)).select(*columns))
        taken = cut_lineage(taken.unionByName(new))
        filled = new.groupBy("job_id").agg(F.count("*").alias("new"))
        left = cut_lineage(left.join(new.select("candidate_id"), "candidate_id", "left_anti").join(filled, "job_id", "left")
                           .select(*columns, (F.col("room") - F.coalesce("new", F.lit(0))).alias("room")).where("room > 0"))
    return taken.select("job_id", F.row_number().over(of_job).alias("rank"), "candidate_id", "final_score")
