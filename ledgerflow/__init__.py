"""ledgerflow: change-data-capture analytics for a micro-loan portfolio, on Spark.

The library turns captured changes of an operational loan table into a
current-state view, builds portfolio marts, KPIs and ML features from it,
checks data quality, reconciles the replica with its source and evaluates
freshness and alert rules over monitoring metrics.  Every operator is a plain
function from DataFrame to DataFrame built from Spark's own expressions, so
Catalyst plans it and the same code runs on a laptop or a large cluster.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
