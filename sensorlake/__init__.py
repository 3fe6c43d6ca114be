"""Indoor-climate analytics on Spark.

Readings from room sensors are landed (bronze), cleaned (silver) and shaped into a
star schema (gold) that answers climate, comfort, alert and energy questions. The
live event log is enriched and windowed with Structured Streaming. Every job is a
DataFrame plan: built-in expressions, hash aggregates, equi-joins and windows that
Catalyst can push down, prune and parallelise.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
