"""Sources: the landing folder (as tables or CSV files) and stored tables."""
