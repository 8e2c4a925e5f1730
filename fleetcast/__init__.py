"""fleetcast: temperature-sensor fleet analytics on Spark.

Merges landed telemetry into deduplicated histories, types the official
weather-station feed, calibrates every sensor against its station, forecasts
48 hours ahead with distance-weighted nearest neighbours on calendar
features, and archives and scores those forecasts.  Every job is a
DataFrame plan; see ``fleetcast.plans`` for the entry points.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
