"""tillroll: retail invoice analytics on Spark.

Ingests invoice lines from workbooks, CSV files, databases and a Parquet
lake; profiles and cleans them; builds and validates a star schema
(customer, product, country and calendar dimensions around an order-line
fact); and answers sales questions as composable DataFrame operations.
"""

__version__ = "0.1.0"
