"""Data quality checks and profiling for the inputs, to run before relying on the results."""
