"""Spark ML models for investment propensity, income imputation and customer segmentation."""
