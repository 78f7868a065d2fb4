"""Market models: clustering, factor analysis, forecasting and anomaly detection."""
