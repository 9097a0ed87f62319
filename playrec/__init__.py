"""Player analytics and first-party game recommendation on Spark.

The package turns a gaming star schema (plays, games, providers) into
per-player features and play histories, learns one vector per player by
regressing gross gaming revenue, finds each player's nearest players by
vector and recommends first-party games those players have played.

Every step is a function from DataFrames to DataFrames, so Catalyst plans
the whole chain and nothing player-sized passes through the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
