"""Models trained on metric history: expected volumes, thresholds, failure risks, anomalies and root causes."""
