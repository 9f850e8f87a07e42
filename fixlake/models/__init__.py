"""Models learned from message traffic: quarantine causes, file anomalies and draft dictionaries."""
