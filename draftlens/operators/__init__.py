"""Pipeline transformations from ladder data to the report. Each takes DataFrames and returns a DataFrame."""
