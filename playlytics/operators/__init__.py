"""Analytics operators: functions from DataFrames to a DataFrame."""
