"""Operators: null-safe joins, latest-per-key, reshaping and grouped model fits."""
