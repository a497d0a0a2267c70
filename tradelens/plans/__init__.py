"""Report plans: the growth reports, their reconciliation and their upkeep."""
