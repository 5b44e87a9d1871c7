"""tickhouse: a dimensional stock-price warehouse built on Spark DataFrames.

Raw vendor feeds (daily bars, symbol lists, company profiles and their monthly
extracts) become a star schema: a symbol dimension, a versioned (type-2) company
dimension, a trading calendar and a daily fact with returns and moving averages.

Two load styles are provided, because they compute different numbers under
similar column names:

* the *rebuild* (``tickhouse.plans.rebuild``) replaces every mart from the
  sources on each run and checks 39 declared data-quality rules;
* the *incremental* load (``tickhouse.plans.incremental``) keeps typed targets
  and merges a trailing slice into them run by run, with high-water marks.

Everything is expressed with built-in Spark SQL functions, joins, windows and
aggregations; no Python UDF sits on a hot path.
"""

__version__ = "0.1.0"
