"""Reading feeds and writing warehouse tables and CSV files."""
