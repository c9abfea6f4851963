"""cohortlab: cohort analytics and outcome modelling on Spark.

The library turns periodic entity snapshots (draft entrants, season records,
ratings, awards, staff and league settings) into peer-relative entry features,
lifetime value targets, time-respecting training splits, calibrated success
models and ranked boards.  Every step is a DataFrame transformation or a
``pyspark.ml`` estimator, so the same code runs on a laptop and on a cluster.

Packages:
    sources    reading, landing and writing snapshot tables
    functions  column expressions and exact distributed order statistics
    operators  DataFrame -> DataFrame building blocks
    plans      jobs that read the snapshot tables and compose operators
    streaming  incremental and streaming maintenance of derived tables
"""

__version__ = "0.1.0"
