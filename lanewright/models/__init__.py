"""Estimation and forecasting models, fitted on the cluster with Spark SQL and MLlib."""
