"""Models trained on event logs: segmentation, propensity, recommendation and anomaly detection."""
