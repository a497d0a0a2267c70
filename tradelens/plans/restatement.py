"""Why past months of the cluster report changed: the newest category mapping, or the newest promotion types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.config import ReportParams
from tradelens.operators import logistics
from tradelens.plans.reports import RECONCILED_MEASURES, cluster_growth_report, reusable_shop_day_clusters


def without_newest_load(df: DataFrame, ts_col: str = "ingestion_timestamp") -> DataFrame:
    """The rows of all loads but the newest; a table with a single load keeps it."""
    newest, oldest = df.select(F.max(ts_col)).scalar(), df.select(F.min(ts_col)).scalar()
    return df.where((F.col(ts_col) < newest) | (oldest == newest))


def report_restatement(tables, params: ReportParams) -> DataFrame:
    """Each measure of the cluster report before and after the newest loads, and how much each load changed it.

    The report is worked out without either newest load, with that of the
    categories, and with both. Clusters depend on the categories and shipments
    on the promotions alone, so each is computed for the two states of its
    table and reused. Missing values count as 0 in the changes.
    """
    p = params.resolved()
    old_categories = tables.with_tables(category_clusters=without_newest_load(tables.category_clusters))
    old_promotions = tables.with_tables(fsv_promotions=without_newest_load(tables.fsv_promotions))
    before, after = reusable_shop_day_clusters(old_categories, p), reusable_shop_day_clusters(tables, p)
    # The checkpoint folder is set by now.
    unfunded, funded = (logistics.subsidised_shipments(t, p).checkpoint() for t in (old_promotions, tables))
    measures = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in RECONCILED_MEASURES)
    states = [
        cluster_growth_report(tables, p, clusters, shipments).selectExpr(
            "year", "month", "cluster", f"'{state}' AS state", f"stack({len(RECONCILED_MEASURES)}, {measures}) AS (measure, value)"
        )
        for state, clusters, shipments in (("before", before, unfunded), ("middle", after, unfunded), ("after", after, funded))
    ]
    value = {s: F.max(F.when(F.col("state") == s, F.col("value"))).alias(s) for s in ("before", "middle", "after")}
    sides = reduce(DataFrame.unionByName, states).groupBy("year", "month", "cluster", "measure").agg(*value.values())
    change = lambda new, old: F.round(F.coalesce(new, F.lit(0.0)) - F.coalesce(old, F.lit(0.0)), 4)
    return sides.select(
        "year", "month", "cluster", "measure",
        F.col("before").alias("value_before"), F.col("after").alias("value_after"),
        change("middle", "before").alias("from_categories"), change("after", "middle").alias("from_promotions"),
    )
