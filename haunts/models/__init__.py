"""Model training, persistence, evaluation and serving."""
