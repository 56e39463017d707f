"""larder: a Spark-native grocery, vehicle and market-data warehouse.

Raw extracts land as text, are cleaned and typed, built into dimensions and
facts, checked for quality at every layer, and summarised into reports. Every
step is a function from DataFrames to a DataFrame, so Catalyst plans the whole
chain and nothing passes through the driver.

Subpackages:

- ``functions``: Column expressions (parsing, text, numbers, time).
- ``sources``: reading and landing data (CSV, TSV, JSON, HTML, JDBC, tables).
- ``operators``: reusable relational building blocks (quality checks,
  latest-version selection, ranking, history, bars).
- ``plans``: the warehouse models and jobs built from those pieces.
- ``streaming``: incremental versions of the landing and price jobs.
"""

__version__ = "0.1.0"
