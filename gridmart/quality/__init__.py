"""Data quality checks for the racing feed and warehouses."""
