"""Column expressions for missing values, bins and derived features."""
