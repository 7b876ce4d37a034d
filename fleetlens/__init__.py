"""fleetlens: Spark-native analytics for an intercity bus operator.

Three raw tables (trips, maintenance, finance) feed nine operator reports:
demand forecasts, delay risk, feedback clusters, fleet health, service
priority, spare-part and certificate alerts, settlement reconciliation,
route profitability and budget anomalies.  Every report is a lazy Spark
DataFrame built from reusable operators in :mod:`fleetlens.operators`;
models (decision trees, k-means, isolation forest, Holt-Winters) have a
deterministic rule-based branch beside them.
"""

__all__ = ["schemas"]
