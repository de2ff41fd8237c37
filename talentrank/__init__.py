"""talentrank: candidate-to-job matching as Spark DataFrame jobs.

The package cleans raw applicant tables, fits TF-IDF and low-rank skill
models, and ranks candidates for every job with a blend of fuzzy skill
matching, text similarity, latent skill affinity and experience, education
and salary fit.  Every step is a DataFrame-to-DataFrame function, so the
work is partitioned and shuffled by Spark and grows with the cluster.

Layout
------
functions/  column expressions (parsers, normalisers, labels)
operators/  DataFrame operators (cleaning, matching, text and latent models,
            scoring, ranking, intake, insights)
sources/    table readers, model store, exports
plans/      runnable jobs that read a data folder and return a DataFrame
streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
