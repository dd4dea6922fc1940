"""casebook: bank and retail case-study analytics as Spark DataFrame jobs.

The package turns raw extracts of a digital bank (node allocations and an
account ledger) and a clothing retailer (catalogue and basket lines) into the
analyses a data team runs on them: tenure and allocation reports, month-end
balances and growth, sales totals, rankings, revenue shares and basket
statistics, together with validated loads, staging views, column tests,
streaming jobs and incremental merges.

Layout:

* ``casebook.sources``   declared schemas, readers, validated loads, sinks
* ``casebook.functions`` column expressions (signed amounts, exact rounding)
* ``casebook.operators`` reusable DataFrame operators (percentiles, checks,
  deduplication, co-occurrence counts, merges)
* ``casebook.plans``     the analyses, as DataFrame -> DataFrame functions
* ``casebook.streaming`` Structured Streaming jobs over arriving extracts
* ``casebook.jobs``      one ``(spark, root)`` entry point per analysis
"""

__version__ = "0.1.0"
