"""hearthline: a Spark-native brokerage warehouse and analytics engine.

It cleans a brokerage's raw listing feed, merges it into a normalised set of
Parquet tables with stable keys and integrity checks, and answers the
business reports over a warehouse snapshot, all as DataFrame jobs that
partition and shuffle across a cluster.
"""

__all__ = ["jobs"]
