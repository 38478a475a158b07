"""Storage-agnostic DataFrame transformations."""
