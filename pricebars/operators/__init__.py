"""DataFrame operators: each takes DataFrames and returns a DataFrame."""

from pyspark import cloudpickle

from pricebars.operators import correlations, scans, suggestions

# These run in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(correlations)
cloudpickle.register_pickle_by_value(scans)
cloudpickle.register_pickle_by_value(suggestions)
