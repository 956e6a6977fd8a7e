"""Spark-native weather time-series engine.

Hourly observations for many locations are ingested from archive responses
(JSON envelopes, positional blocks, CSV exports), validated, deduplicated,
labelled with condition descriptions and summarised into monthly marts,
data-quality reports and dashboard trends.  Every operator is a function from
DataFrames to a DataFrame; jobs in :mod:`stratus.plans` read a folder of
tables and run them.
"""

__version__ = "0.1.0"
