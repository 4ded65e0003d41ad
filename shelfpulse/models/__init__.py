"""Models trained on views: forecasting, daily profile clustering and recommendations."""
