"""jobloom: a Spark job-board engine.

It turns captured job-site search pages, posting pages and staged per-source
listings into one ranked job board, keeps an incremental description store,
and reports on every step.  Every operator is a function from DataFrames to a
DataFrame, so steps compose with ``df.transform`` and Catalyst plans the whole
chain at once.
"""

__version__ = "0.1.0"
