"""empirica: empirical-finance jobs on Spark DataFrames.

The package turns raw stock, accounting, bond, option and macro tables into
research results: rolling betas, portfolio sorts, factor replication,
Fama-MacBeth and fixed-effects regressions, event studies, penalised
predictor selection and option-pricing learners.  Every job is a Spark plan
over DataFrames; only model-sized results (coefficients, small matrices)
ever reach the Spark driver.

Layout
------
sources    readers and writers of raw files and stored tables
functions  column expressions (dates, buckets, the normal distribution)
operators  reusable DataFrame -> DataFrame building blocks
plans      the finance jobs, each a function of (spark, source_dir)
streaming  incremental variants of batch loaders
"""

__version__ = "0.1.0"
