"""webmill: web-log reports, link ranking, review preparation and
recommendation, attribute imputation, similarity, clustering and
document search, written as composable Spark DataFrame jobs.

Every operator is a plain function that takes and returns DataFrames, so
operators chain with ``df.transform``.  Whole jobs that read a folder of
Parquet tables live in :mod:`webmill.plans`.
"""

__version__ = "0.1.0"
