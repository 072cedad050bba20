"""Jobs for the per-series random forest models."""
