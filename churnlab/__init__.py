"""churnlab: distributed churn analytics on Spark.

Profiles wide subscriber tables, cleans and encodes them, reduces them to
principal components, trains and compares binary classifiers, and evaluates
stored model runs, all as DataFrame and MLlib jobs that partition and shuffle
the work across a cluster.
"""

__version__ = "0.1.0"
