"""orderlens: Spark-native analytics for online-retail order-item data.

The library profiles and cleans order-item tables, derives calendar, delivery and
margin features, and computes revenue, profit, delivery, discount, fraud, churn and
product reports, monthly trends, distribution statistics and a seasonal revenue
forecast. Every job is a DataFrame-in, DataFrame-out function built from Spark SQL
expressions, so the heavy work is planned by Catalyst and runs on the cluster.
"""

__version__ = "0.1.0"
