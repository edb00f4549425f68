"""Statistical and machine learning models of yield curves and indicators.

Spark partitions the work by curve or by series. Models shared by all economies are fitted from
aggregates whose size does not depend on the amount of data.
"""
