"""End-to-end jobs, one module per data domain. Each job takes a Spark session
and the folder holding the input tables, and returns a DataFrame."""
