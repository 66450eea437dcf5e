"""Models for approval probability, overdue risk, client segmentation, volume forecasting and anomaly detection."""
