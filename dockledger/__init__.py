"""Procurement analytics on Spark: quality gate, warehouse, supplier KPIs and late-shipment risk."""

__version__ = "0.1.0"
