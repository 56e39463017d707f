"""Warehouse models and jobs: grocery, vehicles, prices, weather, reviews,
catalog history and sales, each built from DataFrame operations."""
