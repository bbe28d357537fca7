"""Data quality checks for the topic and tables: invalid, late or missing data and schema drift."""
