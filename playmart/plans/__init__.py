"""Runnable jobs: each takes a session and the folder of raw input tables.

Jobs read the raw tables lazily, run the operators, write their warehouse
tables (replacing only their own partitions) and return the resulting rows as
a DataFrame.  Multi-step jobs record finished steps in the warehouse ledger, so
a stopped job restarted for the same day redoes only unfinished steps.
"""
