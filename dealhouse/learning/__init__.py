"""Models trained on warehouse data: win probability, durations, segments, forecasts, anomalies."""
