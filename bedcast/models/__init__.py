"""Spark ML side: feature recipe, model search and stacking, saved models."""
