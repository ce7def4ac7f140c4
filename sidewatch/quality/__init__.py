"""Data quality checks for inputs and completed runs. Checks report issues and never modify data."""
