"""The rule-based estimator. Stages run in order: ``panel``, ``states``, ``profiles``, ``imputation``."""
