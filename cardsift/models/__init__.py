"""Models for fraud scoring and explanation, anomaly detection, segmentation and forecasting."""
