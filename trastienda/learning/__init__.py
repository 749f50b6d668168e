"""Models trained on warehouse data. Predictive models return holdout rows for evaluation."""
