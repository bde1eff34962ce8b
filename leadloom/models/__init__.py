"""Machine learning jobs that build features with DataFrames and fit models with Spark MLlib."""
