"""Movie-ratings analytics on Apache Spark.

``sources`` reads landed lines and keeps keyed result tables, ``functions``
holds the column expressions (field grammar, exact rounded means, UTC dates),
``operators`` the DataFrame-to-DataFrame steps (parsing, cleaning, answers,
cells, table helpers), ``plans`` the jobs of shape ``(spark, data_dir) ->
DataFrame``, and ``streaming`` the Structured Streaming jobs.
"""
