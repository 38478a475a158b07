"""A card-transaction warehouse on Spark: nightly loads, SCD Type 2 histories and fraud reports."""

__version__ = "0.1.0"
