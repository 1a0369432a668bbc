"""Loyalty, order, delivery and kitchen analytics for food businesses, on Apache Spark."""
