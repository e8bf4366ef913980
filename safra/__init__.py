"""safra: commodity price-quote analytics on Spark.

Bulletin pages are crawled, price tables are extracted to raw quote records,
cleaned into processed snapshots, loaded into a warehouse quote table with a
star schema, and analysed (monthly changes, rankings, distributions, outliers,
seasonality, forecasts), all as DataFrame operators that scale with the data.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
