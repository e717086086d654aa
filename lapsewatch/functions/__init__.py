"""Column expressions for data cleaning and derived features."""
