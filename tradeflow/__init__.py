"""tradeflow: Spark jobs for a trade-log warehouse.

The package ingests CSV trade messages from a message feed, parses, validates
and deduplicates them, loads a small warehouse (transactions, dimensions,
daily summaries, price bars, volume metrics, performance and anomalies) and
keeps bitemporal history of trades and derived tables.

Layout:

* ``functions`` - column expressions (strict parsing, keys, canonical values).
* ``operators`` - DataFrame -> DataFrame transformations.
* ``sources`` / ``sinks`` - readers and writers for feeds, files and tables.
* ``streaming`` - Structured Streaming jobs built from the same operators.
* ``plans`` - end-to-end jobs that read a folder of input tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
