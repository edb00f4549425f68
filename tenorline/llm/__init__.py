"""Text preprocessing for language model training: filtering, deduplication, mixing and encoding.

Operators take and return DataFrames. They read only the columns they specify, so inputs may have
extra columns. Most run Spark jobs eagerly and checkpoint intermediate results as Parquet under
``spark.checkpoint.dir``, so those results survive executor loss.
"""
