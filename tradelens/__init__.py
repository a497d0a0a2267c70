"""tradelens: marketplace growth, revenue and cost analytics on Apache Spark.

The library turns order, order-line, logistics, promotion, advertising and
exchange-rate tables of an online marketplace into monthly growth reports for
the whole platform and per seller cluster, plus the analyses built around
them (cohorts, churn, rankings, data-quality checks, streaming upkeep and
simple models). Every step is a function over DataFrames made of built-in
Spark expressions, so Catalyst and adaptive execution plan the work.
"""

from tradelens.config import ReportParams
from tradelens.sources.tables import Tables

__all__ = ["ReportParams", "Tables"]
