"""lodgestar: a Spark-native star-schema warehouse for hotel booking extracts.

The library stages a raw booking extract, builds seven dimensions and one
fact table with dense surrogate keys, validates and publishes each load, and
answers revenue, cancellation, demand and relationship questions as Spark
DataFrames. Every function takes and returns DataFrames (or reads tables from
a folder given as an argument), so Catalyst plans the whole job end to end.
"""

__version__ = "0.1.0"
