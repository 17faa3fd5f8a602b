"""Iterative algorithms and machine learning models for stores, customers and prices."""
