"""DataFrame operators of the marketplace reports and the analyses around them.

Each operator takes DataFrames (and report parameters) and returns a
DataFrame. Only the ranking, model and similar multi-step operators run Spark
jobs of their own.
"""
