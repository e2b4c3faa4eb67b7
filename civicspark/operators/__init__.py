"""Reusable DataFrame operators: aggregates, per-key picks, windows, dissolve and components."""
