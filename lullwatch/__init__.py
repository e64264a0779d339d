"""Monitor message streams on Spark: forward payloads, count panes, detect idle periods, archive windows."""

__version__ = "0.1.0"
