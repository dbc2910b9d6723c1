"""Daily data work of a song-request (karaoke booth) service, built on Spark.

The package turns raw client logs into date-partitioned play tables, cleans the
song catalog, computes 1-, 7- and 30-day play features, ranks songs by a heat
index, merges user accounts from four sign-up channels and finds daily and
seven-day active users.  Every operator is a DataFrame -> DataFrame function
built from native Spark expressions; I/O lives in :mod:`playmart.sources` and
the runnable, restartable jobs in :mod:`playmart.plans`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
