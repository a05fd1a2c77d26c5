"""Jobs: each function takes a SparkSession and a data folder and returns a DataFrame."""
