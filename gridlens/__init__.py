"""gridlens: smart-meter and power-grid analytics on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators shared by batch
jobs and Structured Streaming jobs:

* ``gridlens.sources``   decode topic payloads, archive them, keyed tables.
* ``gridlens.functions`` column expressions (time parsing, coercion, text).
* ``gridlens.operators`` quality flags, rollups, alerts, cycle tracking,
  dashboard views, load forecasting and news analysis.
* ``gridlens.plans``     ready-made jobs over a folder of input tables.
* ``gridlens.streaming`` the monitoring streams.
"""

from gridlens.config import GridConfig, DEFAULT_CONFIG

__all__ = ["GridConfig", "DEFAULT_CONFIG"]
