"""The fleet jobs: summaries, reports, time series, fuel alerts, risk scores, forecast."""
