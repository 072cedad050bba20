"""Demand metrics for planning, and models for cases the two estimators do not cover."""
