"""lockdesk: lock, hedge, funding and sale analytics for a mortgage capital-markets desk on Spark.

Everything is expressed with the DataFrame API so Catalyst can prune columns, push filters
into the Parquet scans and pick join strategies from runtime statistics. Operators are pure
functions from DataFrames to a DataFrame; the jobs in ``lockdesk.plans`` read the raw feeds
from a base directory and compose them.
"""

__all__ = ["settings"]
