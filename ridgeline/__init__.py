"""ridgeline: a Spark-native warehouse for a bicycle retailer's CRM and ERP extracts.

Raw extracts (bronze) are cleansed into silver tables, integrated into a gold star
schema (two dimensions and a sales fact) and checked at every layer.  Every step
is a DataFrame transformation built from Spark's own functions, so Catalyst and
adaptive execution plan the work and it scales out with the cluster.

Packages:

* ``functions`` - column-level rules (trimming, code decoding, date parsing).
* ``operators`` - reusable DataFrame operators (latest row per key, validity
  ranges, dense surrogate keys, lookups, checks, ranking, graph clustering).
* ``sources``   - table readers, landing-line CSV ingest and the warehouse store.
* ``plans``     - the silver, gold, quality, reporting and mining jobs.
* ``streaming`` - Structured Streaming versions of the sales load.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
