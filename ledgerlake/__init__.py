"""Sales warehouse and analytics on Spark.

Raw customer, employee, product and order feeds are landed as bronze
strings, typed and trimmed into silver, checked, and published as a star
schema (three dimensions and an order-line fact).  Report, dashboard,
hierarchy, monitoring and streaming jobs run over that schema.  Every job
is a Spark DataFrame plan, so the same code runs on a laptop or a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
