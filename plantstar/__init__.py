"""plantstar: a Spark-native shop-floor warehouse.

Turns change-data-capture logs of a plant's master database and JSON event
feeds of its machines into a star schema (dimensions with stable surrogate
keys, machine-stop, scrap and production facts) and the reports built on it.
Every job is a DataFrame plan; the same operators serve batch and Structured
Streaming runs.
"""

__version__ = "0.1.0"
