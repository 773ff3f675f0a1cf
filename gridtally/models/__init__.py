"""Statistical and machine learning models that complement the billing rules, built on Spark aggregates and MLlib."""
