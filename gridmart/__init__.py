"""Spark pipelines that turn half-hourly electricity readings from daily JSON files into tested daily marts."""
