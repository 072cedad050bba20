"""Random forest estimator stages: ``cohort``, ``model_input``, ``learning``, then ``estimate``."""
