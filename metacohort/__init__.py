"""Spark-native analytics for stool-metagenome cohorts and clinical variant tables.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``   -- readers and writers (parquet tables, FASTQ, FASTA, profile text, CSV/TSV)
* ``functions`` -- column expressions (sequence helpers, title rules, encoders, statistics tails)
* ``operators`` -- the reusable table operators (cohort, profiles, reads, genes, variants, models)
* ``plans``     -- whole jobs that read a data folder and return a DataFrame
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package used inside pandas UDFs travel with the task (pickled by value),
# so executors need no separate copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
