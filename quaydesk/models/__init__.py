"""Trained and hosted models that replace the built-in text rules for processing email."""
