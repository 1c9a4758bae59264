"""Customer activity from ERP exports, on Spark: sales, backlog and mailing lists."""

__version__ = "0.1.0"
