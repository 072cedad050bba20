"""Jobs that run, maintain and evaluate the rule-based estimator."""
