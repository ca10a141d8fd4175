"""chartrank: chart analytics on Spark.

Turns polled playlist snapshots (a topic of JSON messages, legacy CSV history
files and stored API responses) into a typed history, tracks which title owns
each chart position, fits one regression of position on view count per title,
and exports predictions and raw events as search-index documents.

Every job is a function from DataFrames to a DataFrame; the ``plans`` package
adds thin table-level entry points that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
