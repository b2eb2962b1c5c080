"""Fitted models that improve on the rule-based cleaning and dashboard logic."""
