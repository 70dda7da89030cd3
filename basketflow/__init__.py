"""Spark-native analytics for commerce event topics: carts, orders and deliveries.

The library is a set of DataFrame -> DataFrame functions that serve batch tables
and Structured Streaming alike:

* ``sources``   -- reading message tables and topics, lakes and serving tables.
* ``operators`` -- decoding, cleaning, joins, rollups, reports and audits.
* ``streaming`` -- long-running ingestion and windowed rollups with checkpoints.
* ``functions`` -- small column expressions shared by the operators.
* ``plans``     -- named jobs that read a folder of tables and run one operator chain.
"""

__all__ = ["schemas"]
