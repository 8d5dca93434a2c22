"""River-basin time series on Spark: daily forcing tables, coverage, screening and maps."""
