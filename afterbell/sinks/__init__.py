"""Writers for published tables, the price history maintained by daily runs, and dashboard files."""
