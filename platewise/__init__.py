"""platewise: daily performance reporting for restaurant listings on delivery platforms.

The package turns raw extracts (restaurant groups, outlets, listings, platforms, order events,
reported daily totals, search-rank snapshots, cumulative ratings and hourly weather) into a
daily report per listing, together with data-quality checks, operational summaries and a few
analytical jobs. Everything is expressed with Spark DataFrames so that Catalyst plans it and
the work scales with the cluster.

Layout:

- ``functions``: column expressions (lenient time parsing, Unicode trimming, ratios, tiers).
- ``operators``: reusable DataFrame operators (latest-version dedup, checks, intervals,
  streaks, connected components).
- ``sources``: reading raw tables and CSV extracts, the weather service, stored tables.
- ``plans``: the domain models (staging, daily models, the report, checks, summaries).
- ``streaming``: Structured Streaming versions of the incremental models.
- ``jobs``: one function per job, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
