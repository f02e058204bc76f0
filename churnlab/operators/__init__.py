"""Reusable DataFrame operators: profiling, cleaning, splitting, features, models, evaluation."""
