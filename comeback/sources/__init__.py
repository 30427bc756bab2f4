"""Schema definitions, and readers and writers for tables, CSV files and ID lists."""
