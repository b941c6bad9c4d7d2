"""Table readers and writers for Parquet feeds, CSV deliveries, databases and table stores.

A *source* is a set of tables with the schemas in ``layouts`` and one row per key. Feed snapshots
and loaded CSV deliveries are both sources, and every warehouse can be built from either.
"""
