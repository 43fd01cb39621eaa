"""Order and inventory analytics on Spark.

Batch and streaming jobs share the same DataFrame transformations: the
dimension bootstrap from the raw order export, the order topic decoder, the
daily aggregate and inventory tables, the dashboard views, the data-quality
checks and the per-series demand forecast.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
