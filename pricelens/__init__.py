"""pricelens: regional pricing and affordability analytics on Spark.

The library turns raw scraped price mentions, stored web pages, wage
indicator payloads and currency quotes into clean US-dollar tables, joins
them to an hourly-wage proxy, and answers questions such as "how many hours
of local work does a subscription or a game cost in each country?".

Layout:

* ``pricelens.sources``   - table loading, lookups and idempotent sinks.
* ``pricelens.functions`` - column expressions (parsing, rounding, features)
  and the small Arrow-batched HTML helpers.
* ``pricelens.operators`` - ``DataFrame -> DataFrame`` operators: cleaning,
  joins, reports, statistics, keywords, extraction and models.
* ``pricelens.plans``     - runnable jobs of ``(spark, data_dir)`` that read the
  raw tables and compose the operators.
* ``pricelens.streaming`` - the cleaning jobs run as Structured Streaming
  queries with exactly-once sinks.
"""

__version__ = "0.1.0"
