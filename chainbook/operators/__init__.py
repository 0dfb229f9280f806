"""Analytics as functions from source tables (or stage outputs) to DataFrames."""
