"""Loan-portfolio and call-center reporting on Apache Spark."""

__version__ = "0.1.0"
