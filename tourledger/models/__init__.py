"""Models trained on historical data and logs: career trajectories, next-season forecasts and recommendations."""
