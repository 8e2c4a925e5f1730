"""Structured Streaming jobs: continuous ingest, station observations,
hourly means, live status, calibration, forecast and the full live cycle.

Every job reads a file stream with an explicit schema and is checkpointed.
Sinks write one ``batch=<id>`` partition per micro-batch with dynamic
overwrite, so a micro-batch replayed after a restart rewrites the same files
instead of adding copies; readers take the newest version of each key.
"""
