"""Models and forecasts. Each is trained only on data available before its cutoff and evaluated on later data."""
