"""stridegrid: movement-telemetry and territory analytics on Spark.

Players' movement messages are validated, gated against impossible speeds, enriched with
city-wide weather and air-quality multipliers and turned into capped rewards ("armies").
On top of the scored history the library offers reports, spatial joins over district
geometry, territory-graph analytics and bulk settlement of game orders.

Every operator is a ``DataFrame -> DataFrame`` function; the ``plans`` package wires them
to tables stored as Parquet, and the ``streaming`` package runs the same logic as
Structured Streaming jobs.
"""

from stridegrid.config import GameConfig, DEFAULT_CONFIG

__all__ = ["GameConfig", "DEFAULT_CONFIG"]
