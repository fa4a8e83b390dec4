"""Machine-learning helpers: feature vectors, PMML scoring and MLlib model summaries."""
