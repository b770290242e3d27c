"""Model training and evaluation jobs. Each writes its model, results and metrics to `output`."""
