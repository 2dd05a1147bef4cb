"""courtcast: head-to-head contest forecasting as Spark DataFrame and MLlib jobs.

The library turns landed game, player and bookmaker logs into validated tables,
builds point-in-time features (Elo ratings, rest, recent form, roster strength),
runs walk-forward backtests of several models, compares forecasts with market
prices and scores tables of matchups.

Layout:

* ``sources``   - declared schemas, table readers, shared storage and incremental ingest
* ``functions`` - reusable Column expressions (dates, odds, ratings, scoring rules)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - named jobs of (spark, data_dir) that compose operators end to end
* ``streaming`` - Structured Streaming versions of the ingest jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
