"""Source definitions and readers for landed CSV, JSON and Excel files."""
