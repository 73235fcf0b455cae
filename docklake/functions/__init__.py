"""Column expressions for time, JSON, geography and aggregation."""
