"""wattline: Spark-native analytics for electricity meter telemetry.

Readings travel as JSON messages keyed by building; the library parses and
validates them, lands raw readings, keeps event-time rollups per meter,
building and fleet (batch and Structured Streaming), ranks peak and quiet
periods, builds next-window spike features, and trains, evaluates and applies
a Spark ML random forest that predicts a meter's next consumption spike.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions; nothing runs at import time.
"""

__all__ = ["schema", "session"]
