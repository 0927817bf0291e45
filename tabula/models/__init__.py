"""Model fitting helpers and held-out evaluation on top of ``pyspark.ml``."""
