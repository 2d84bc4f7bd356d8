"""Structured Streaming versions of the admission, watchlist, traffic, spike and
ingestion jobs.

Each stream reads a landing folder of Parquet files in arrival order and runs to
completion (``availableNow``), so a scheduler can start it whenever new files land.
Progress lives in the stream's checkpoint; derived state lives in Parquet folders
versioned by micro-batch id, so a batch replayed after a failure rewrites exactly
its own folder and a restart neither loses nor repeats work.
"""

from pyspark import cloudpickle

from pricebars.streaming import state

# The processors run in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(state)
