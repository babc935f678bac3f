"""docmarts: stage raw e-commerce document collections and build marts on Spark.

The library turns nested shop documents (sessions, event logs, search queries,
support tickets, moderation reviews, price histories, recommendations) into
clean typed tables and builds user-activity and support-efficiency marts and
analytics from them.  Every job is a DataFrame plan; nothing passes through
the driver.
"""

__all__ = ["session", "sources", "sinks", "functions", "operators", "plans", "streaming"]
