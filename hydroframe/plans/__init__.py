"""Jobs over a dataset folder: functions of (spark, data_dir) returning a DataFrame."""
