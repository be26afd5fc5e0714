"""Jobs that train models on price history. Each publishes its predictions and a summary report."""
