"""Model work: feature preparation, classifiers, model selection, metrics and synthetic data."""
