"""DataFrame -> DataFrame operators of the daily jobs."""
