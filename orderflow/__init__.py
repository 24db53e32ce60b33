"""orderflow: an order-feed analytics library on Apache Spark.

Raw order rows (bronze) are validated into accepted orders (silver) or set
aside with a reason (quarantine), deduplicated, logged for change capture and
rolled up into business (gold) and monitoring tables.  Every operator is a
function from DataFrames to a DataFrame, so the same code serves batch jobs,
Structured Streaming micro-batches and ad-hoc reports.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
