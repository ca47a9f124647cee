"""Jobs: each reads the raw feeds under a base directory and returns the result DataFrame.

Every job takes ``(spark, base)`` first; the remaining keyword parameters carry the desk's
business dates with the defaults of the delivered extract (last full business day 2026-09-11).
"""
