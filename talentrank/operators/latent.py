"""Latent skill model: an uncentred truncated SVD of the candidate-by-skill matrix.

A is the 0/1 matrix with one row per candidate and one column per
dictionary skill.  V has its top-k right singular vectors (k <= 50).  The
N x S reconstruction A V V^T is never built: a candidate's factor is
u = (A V)[c] = the sum of V over its own skills, and every prediction is a dot
product of u with a row of V (or with a job's mean skill factor), computed only
for the pairs that are needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentrank.config import MAX_RANK
from talentrank.functions.skills import skill_key
from talentrank.operators.text_model import flat_lists
from talentrank.plans.sizing import broadcast_if_small
from talentrank.session import cut_lineage

# Skill factors (S rows of k doubles) are broadcast only up to this many skills.
MAX_BROADCAST_FACTORS = 250_000

FACTOR = T.ArrayType(T.DoubleType())
BATCH_CANDIDATES = 4_000  # whose skills' factors a task holds at a time


def own_skills() -> F.Column:
    """A candidate's distinct lower-cased, stripped skills."""
    return F.array_distinct(F.transform("skills_list", lambda s: skill_key(s)))


def per_candidate(combine: np.ufunc, rows: dict[str, int], values: np.ndarray, own: pa.ListArray) -> np.ndarray:
    """Each candidate's rows of `values`, found by its skills, combined into one; zeros without any."""
    out = np.zeros((len(own), values.shape[1]), values.dtype)
    candidate, skills = flat_lists(own)
    at = pc.index_in(skills, value_set=pa.array(list(rows), pa.string()))
    known = at.is_valid().to_numpy(zero_copy_only=False)
    if known.any():
        some, starts = np.unique(candidate[known], return_index=True)
        out[some] = combine.reduceat(values[np.fromiter(rows.values(), int, len(rows))[at.drop_null().to_numpy()]], starts)
    return out


def skill_interactions(candidates: DataFrame) -> DataFrame:
    """(candidate_id, skill): each candidate's distinct lower-cased, stripped skills."""
    return candidates.select("candidate_id", F.explode(own_skills()).alias("skill"))


def skill_frequency(interactions: DataFrame, n_candidates: int) -> DataFrame:
    """Candidates holding each dictionary skill and their share of the pool."""
    return interactions.groupBy("skill").agg(F.count(F.lit(1)).alias("candidates")).select(
        "skill", F.col("candidates").cast("bigint"), (F.col("candidates") / F.lit(float(n_candidates))).alias("share")
    )


def latent_rank(n_candidates: int, n_skills: int, max_rank: int = MAX_RANK) -> int:
    return min(max_rank, min(n_candidates, n_skills) - 1)


def dot(a: F.Column, b: F.Column) -> F.Column:
    """Dot product of two equal-length double arrays.

    A built-in higher-order function: one compact loop in the generated code,
    where a written-out sum of k products would grow the stage's method past
    the size the JIT compiles.
    """
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def summed_factors(df: DataFrame, key: str, factor: str, k: int) -> DataFrame:
    """(key, factor): element-wise sums of `factor` per key, as k plain sums that
    combine map-side (nothing is collected per key)."""
    sums = df.groupBy(key).agg(*[F.sum(F.col(factor)[i]).alias(f"_f{i}") for i in range(k)])
    return sums.select(key, F.array(*[F.col(f"_f{i}") for i in range(k)]).alias(factor))


@dataclass
class SkillModel:
    """Fitted latent skill model.

    k: rank (0 when there is no model); singular_values: k values, descending;
    skill_factors: (skill, factor) with the rows of V; candidate_factors:
    (candidate_id, factor) with the rows of A V for candidates with skills.
    """

    k: int
    n_candidates: int
    n_skills: int
    singular_values: list[float]
    skill_factors: DataFrame
    candidate_factors: DataFrame


# One task decomposes the counts of how often two skills occur together: as a full matrix for up to MAX_GRAM_SKILLS
# skills, and from the counts above zero for up to MAX_GRAM_COUNTS of them.  Beyond both, Spark's ARPACK solver runs
# with matrix-vector products over all candidates.
MAX_GRAM_SKILLS = 4_000
MAX_GRAM_COUNTS = 12_000_000
SPARE_VECTORS = 14  # iterated beside the wanted ones, so that the last of those converge as fast
KRYLOV_DEPTH = 6
PRODUCT_CELLS = 8_000_000  # numbers that one step of a sparse product holds


def _full_eigen(i: np.ndarray, j: np.ndarray, n: np.ndarray, size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues and their vectors of the symmetric matrix with n at (i, j), i <= j."""
    gram = np.zeros((size, size))
    gram[i, j] = gram[j, i] = n
    values, vectors = np.linalg.eigh(gram)
    return values[::-1][:k], vectors[:, ::-1][:, :k]


def _sparse_eigen(i: np.ndarray, j: np.ndarray, n: np.ndarray, size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The same without the zeros, by a restarted block Krylov iteration that runs until rounding ends its progress."""
    width = k + SPARE_VECTORS
    if size <= KRYLOV_DEPTH * width:  # the basis would span everything
        return _full_eigen(i, j, n, size, k)
    off = i != j
    row, column, value = np.concatenate([i, j[off]]), np.concatenate([j, i[off]]), np.concatenate([n, n[off]]).astype(float)
    order = np.argsort(row, kind="stable")
    row, column, value = row[order], column[order], value[order]
    step = max(1, PRODUCT_CELLS // width)

    def product(x: np.ndarray) -> np.ndarray:
        out = np.zeros_like(x)
        for at in range(0, len(row), step):
            rows = row[at:at + step]
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            out[rows[starts]] += np.add.reduceat(value[at:at + step, None] * x[column[at:at + step]], starts)
        return out

    block, before = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0], np.inf
    while True:
        basis, image = [block], [product(block)]
        for _ in range(KRYLOV_DEPTH - 1):
            new = image[-1]
            for _ in range(2):  # the second pass removes what rounding left of the first
                for own in basis:
                    new = new - own @ (own.T @ new)
                new = np.linalg.qr(new)[0]
            basis.append(new)
            image.append(product(new))
        q, image = np.hstack(basis), np.hstack(image)
        values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        values, turn = values[::-1][:width], turn[:, ::-1][:, :width]
        block = q @ turn
        left = np.linalg.norm(image @ turn[:, :k] - block[:, :k] * values[:k], axis=0).max() / max(values[0], 1.0)
        if left < 1e-15 or left < 1e-11 and left > before / 2:
            return values[:k], block[:, :k]
        before = left


def _skill_pairs(indexed: DataFrame) -> DataFrame:
    """(i, j, n): how many candidates hold both skills, i <= j.  `indexed` has a row (candidate_id, idx) per interaction."""
    own = indexed.groupBy("candidate_id").agg(F.collect_list("idx").alias("own"))
    pairs = own.select("own", F.explode("own").alias("i")).select("i", F.explode("own").alias("j")).where("i <= j")
    return pairs.groupBy("i", "j").agg(F.count("*").alias("n"))


def _decompose_counts(counts: DataFrame, k: int, n_skills: int) -> DataFrame:
    """(idx, factor, sigma): the k right singular vectors and values from the counts of `_skill_pairs`."""
    eigen = _full_eigen if n_skills <= MAX_GRAM_SKILLS else _sparse_eigen

    def decompose(batches):
        found = pd.concat([pd.DataFrame({"i": [], "j": [], "n": []}, dtype="int64"), *batches])
        values, vectors = eigen(*(found[name].to_numpy() for name in "ijn"), n_skills, k)
        sigma = np.sqrt(np.maximum(values, 0.0))
        yield pd.DataFrame({"idx": np.arange(n_skills), "factor": list(vectors), "sigma": [sigma] * n_skills})

    return counts.repartition(1).mapInPandas(decompose, "idx int, factor array<double>, sigma array<double>")


def _decompose_rows(indexed: DataFrame, k: int, n_skills: int) -> DataFrame:
    """The same by Spark's RowMatrix, for dictionaries whose co-occurrences would not fit a task."""
    from pyspark.mllib.linalg import Vectors
    from pyspark.mllib.linalg.distributed import RowMatrix

    spark = indexed.sparkSession
    own = indexed.groupBy("candidate_id").agg(F.sort_array(F.collect_list("idx")).alias("idx")).persist()
    rows = own.rdd.map(lambda r, s=n_skills: Vectors.sparse(s, r.idx, [1.0] * len(r.idx)))
    svd = RowMatrix(rows).computeSVD(k, computeU=False)
    own.unpersist()
    # A rank below k: the missing singular values are zero and their vectors add nothing to A V V^T.
    found = svd.V.toArray()
    shared = spark.sparkContext.broadcast((np.hstack([found, np.zeros((n_skills, k - found.shape[1]))]), np.pad(svd.s.toArray(), (0, k - found.shape[1]))))

    def attach(batches):
        v, sigma = shared.value
        for batch in batches:
            yield pd.DataFrame({"idx": batch["id"], "factor": list(v[batch["id"]]), "sigma": [sigma] * len(batch)})

    return spark.range(n_skills).mapInPandas(attach, "idx int, factor array<double>, sigma array<double>")


def fit_skill_model(interactions: DataFrame, n_candidates: int, max_rank: int = MAX_RANK, dictionary: DataFrame | None = None) -> SkillModel:
    """Fit the truncated SVD of the candidate-by-skill matrix.

    The dictionary (by default the skills of the interactions) is indexed in sorted order with a distributed
    zipWithIndex.  The factors stay in Spark; only the k singular values come back to the driver.
    """
    spark = interactions.sparkSession
    skills = (interactions if dictionary is None else dictionary).select("skill").distinct().orderBy("skill")
    indexed = skills.rdd.zipWithIndex().map(lambda t: (t[0][0], int(t[1])))
    index = spark.createDataFrame(indexed, "skill string, idx int").persist()
    n_skills = index.count()
    k = latent_rank(n_candidates, n_skills, max_rank)
    empty_sf = spark.createDataFrame([], T.StructType([T.StructField("skill", T.StringType()), T.StructField("factor", FACTOR)]))
    empty_cf = spark.createDataFrame([], T.StructType([T.StructField("candidate_id", T.LongType()), T.StructField("factor", FACTOR)]))
    if k < 1:
        index.unpersist()
        return SkillModel(0, n_candidates, n_skills, [], empty_sf, empty_cf)

    indexed = interactions.join(index, "skill").select("candidate_id", "idx")
    counts = _skill_pairs(indexed).persist()
    in_task = n_skills <= MAX_GRAM_SKILLS or counts.count() <= MAX_GRAM_COUNTS
    # Stored, since a second run could turn the signs of the vectors.
    found = cut_lineage(_decompose_counts(counts, k, n_skills) if in_task else _decompose_rows(indexed, k, n_skills))
    counts.unpersist()
    sigma = [float(x) for x in found.select("sigma").first()[0]]
    skill_factors = index.join(found, "idx").select("skill", "factor")
    candidate_factors = summed_factors(
        interactions.join(broadcast_if_small(skill_factors, MAX_BROADCAST_FACTORS), "skill"), "candidate_id", "factor", k
    )
    return SkillModel(k, n_candidates, n_skills, sigma, skill_factors, candidate_factors)


def _shared_factors(model: SkillModel):
    """Every skill's row of V, for the tasks."""
    found = model.skill_factors.toPandas()
    return model.skill_factors.sparkSession.sparkContext.broadcast(
        ({skill: i for i, skill in enumerate(found["skill"])}, np.vstack([*found["factor"], np.empty((0, model.k))])))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_CANDIDATES):
            yield batch.slice(start, BATCH_CANDIDATES)


def factors_of(candidates: DataFrame, model: SkillModel) -> DataFrame:
    """(candidate_id, factor): the candidate factors of the model, summed in each candidate's own row instead of a shuffle.

    Like the model's, they leave out candidates without a known skill.
    """
    if model.k < 1 or model.n_skills > MAX_BROADCAST_FACTORS:
        return model.candidate_factors
    shared = _shared_factors(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, factors = shared.value
        names = pa.array(list(row), pa.string())
        for batch in _slices(batches):
            candidate, skills = flat_lists(batch.column(1))
            some = np.unique(candidate[pc.is_in(skills, value_set=names).to_numpy(zero_copy_only=False)])
            sums = per_candidate(np.add, row, factors, batch.column(1))[some]
            ends = pa.array(np.arange(len(some) + 1, dtype=np.int32) * factors.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(some)), pa.ListArray.from_arrays(ends, pa.array(sums.ravel()))],
                                             names=["candidate_id", "factor"])

    return candidates.select("candidate_id", own_skills().alias("own")).mapInArrow(add, "candidate_id long, factor array<double>")


def predicted_affinity(interactions: DataFrame, model: SkillModel) -> DataFrame:
    """P[c, s] = (A V V^T)[c, s] for every interaction pair.

    Only the skills' names are shuffled, to bring each candidate's together; their factors wait in the tasks.
    """
    if 1 <= model.k and model.n_skills <= MAX_BROADCAST_FACTORS:
        shared = _shared_factors(model)

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            row, factors = shared.value
            names = pa.array(list(row), pa.string())
            at = np.fromiter(row.values(), int, len(row))
            for batch in _slices(batches):
                candidate, skills = flat_lists(batch.column(1))
                found = pc.index_in(skills, value_set=names)
                known = found.is_valid().to_numpy(zero_copy_only=False)
                candidate, own = candidate[known], factors[at[found.drop_null().to_numpy()]]
                affinity = np.einsum("ij,ij->i", own, per_candidate(np.add, row, factors, batch.column(1))[candidate])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(candidate)), skills.filter(pa.array(known)), pa.array(affinity)],
                                                 names=["candidate_id", "skill", "affinity"])

        held = interactions.where("candidate_id is not null").groupBy("candidate_id").agg(F.collect_list("skill").alias("own"))
        return held.mapInArrow(predict, "candidate_id long, skill string, affinity double")
    if model.k < 1:
        return interactions.select("candidate_id", "skill", F.lit(0.0).alias("affinity")).where(F.lit(False))
    return (
        interactions.join(model.candidate_factors.withColumnRenamed("factor", "u"), "candidate_id")
        .join(broadcast_if_small(model.skill_factors.withColumnRenamed("factor", "v"), MAX_BROADCAST_FACTORS), "skill")
        .select("candidate_id", "skill", dot(F.col("u"), F.col("v")).alias("affinity"))
    )


def explained_variance(model: SkillModel, frequency: DataFrame) -> DataFrame:
    """Share of the column variance of A kept by the k components.

    Each component's population variance over all N rows of A v_j (rows
    without skills are 0), over the sum of p(1 - p) of the skill shares.  The
    squares of A v_j add up to its squared singular value, and its mean is that
    of v_j weighted by the shares, so no candidate is read again.
    """
    spark = frequency.sparkSession
    if model.k < 1:
        return spark.createDataFrame([(0, None)], "k int, ratio double")
    squares = sum(s * s for s in model.singular_values) / model.n_candidates
    comps = model.skill_factors.join(frequency, "skill").select("share", F.posexplode("factor").alias("j", "x"))
    means = comps.groupBy("j").agg(F.sum(F.col("x") * F.col("share")).alias("mean"))
    kept = means.agg((F.lit(squares) - F.sum(F.col("mean") * F.col("mean"))).alias("kept"))
    total = frequency.agg(F.sum(F.col("share") * (F.lit(1.0) - F.col("share"))).alias("total"))
    return kept.crossJoin(total).select(
        F.lit(model.k).cast("int").alias("k"), (F.col("kept") / F.col("total")).alias("ratio")
    )


def job_skill_factors(elements: DataFrame, model: SkillModel, dictionary: DataFrame) -> DataFrame:
    """(job_id, q): the mean skill factor over the dictionary skills paired with
    the job's elements (either one a substring of the other; a skill paired
    with two elements counts twice).  Jobs without pairs have no row.

    Element keys (bounded by the job catalogue) are broadcast against the
    dictionary in a nested-loop join.
    """
    e = elements.select("job_id", "position", "list", F.col("skill_key").alias("e"))
    pairs = dictionary.select(F.col("skill").alias("d")).join(
        F.broadcast(e), F.col("d").contains(F.col("e")) | F.col("e").contains(F.col("d"))
    )
    with_v = pairs.join(broadcast_if_small(model.skill_factors, MAX_BROADCAST_FACTORS), F.col("d") == F.col("skill"))
    sums = summed_factors(with_v.select("job_id", "factor"), "job_id", "factor", model.k)
    counts = with_v.groupBy("job_id").agg(F.count(F.lit(1)).alias("m"))
    return sums.join(counts, "job_id").select(
        "job_id", F.array(*[F.col("factor")[i] / F.col("m") for i in range(model.k)]).alias("q")
    )
