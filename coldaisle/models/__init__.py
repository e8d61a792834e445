"""Models trained on telemetry history: forecasts, expected cooling, risks, outliers, clusters."""
