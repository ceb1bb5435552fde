"""Machine learning models and their evaluation against simple baselines."""
