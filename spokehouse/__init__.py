"""spokehouse: a sales data warehouse and its analyses as Spark DataFrame jobs."""

__version__ = "0.1.0"
