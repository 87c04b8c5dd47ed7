"""Reporting and analytics for a retail franchise network, on Apache Spark.

`tillbook.jobs` and `tillbook.streaming` provide the entry points for schedulers. They are built from the DataFrame
transformations in `tillbook.operators` and `tillbook.models`, which can also be used on their own.
"""

__version__ = "0.1.0"
