"""fundmart: a Spark-native warehouse for private-markets fund administration data.

The package loads four raw feeds (funds, investors, transactions and monthly net
asset values), builds a star schema with hashed surrogate keys and signed cash
flows, maintains monthly NAV history incrementally, ingests arriving records with
Structured Streaming and reports data quality, all as DataFrame plans.

Layout:

- ``functions``: column expressions (surrogate keys, the cash-flow sign rule,
  month and text normalisation).
- ``sources``: reading feeds and delimited text files.
- ``operators``: DataFrame-to-DataFrame transformations (marts, checks, NAV
  series, graph walks, sketches, reports).
- ``plans``: jobs that read a feed folder and return a DataFrame, plus the
  warehouse writes (table replacement, monthly partitions, load log).
- ``streaming``: Structured Streaming ingestion jobs.
"""

__version__ = "0.1.0"
