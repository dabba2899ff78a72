"""Reading and writing tables, CSV files, reports and saved models."""
