"""Extract, clean, store and analyse strength-training logs with PySpark."""
