"""Models and forecasts. Each is trained only on data before a cutoff date and evaluated on later data."""
