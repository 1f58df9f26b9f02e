"""forecourt: a Spark-native history of filling-station fuel prices.

Retailers publish their forecourt prices as JSON feeds and as store web pages.
This package turns a fetch log of those sources into a raw zone of landed
snapshots, flattens the snapshots into a date-partitioned Parquet price table,
keeps it current in batch or with Structured Streaming, and answers reporting,
quality and monitoring questions over it with the DataFrame API.
"""

__all__ = ["schemas"]
