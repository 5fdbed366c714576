"""Models trained on samples, baselines and operator feedback."""
