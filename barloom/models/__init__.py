"""Spark training and inference jobs for the three model types, per symbol or pooled over all symbols."""
