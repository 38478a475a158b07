"""Fraud detection rules and related analyses, implemented as DataFrame transformations."""
