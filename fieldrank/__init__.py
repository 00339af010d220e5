"""Visit planning for farm-input retailers on Spark.

Builds point-in-time account features from visit logs and regional weather,
vegetation and pest feeds, trains and applies an order-propensity model, and
publishes ranked daily visit plans with reasons, regional risk rollups, sales
trends and product recommendations, all as DataFrame plans.
"""
