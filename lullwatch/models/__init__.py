"""Models trained on historical logs to distinguish expected inactivity from anomalies."""
