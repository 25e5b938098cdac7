"""plandelta: plan-versus-delivery analytics for campus teaching networks, on Spark.

The package cleans raw operational exports (delivery, unit schedules, feedback,
performance, plans, content, issues) into typed tables and derives the
reconciliation products that compare what was planned with what was delivered.
Every job is a DataFrame program: Catalyst plans it, the cluster runs it.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
