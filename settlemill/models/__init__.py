"""Model training jobs. Spark aggregates the data into fixed-size statistics, from which each model is fitted."""
