"""Finecast: explain, predict and prevent retailer chargebacks with Apache Spark."""

__version__ = "0.1.0"
