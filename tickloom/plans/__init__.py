"""Built-in jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write tables also take ``output``, the warehouse directory, which defaults to a new
directory under ``spark.checkpoint.dir``. Unless documented otherwise, jobs compare symbols exactly
and drop ticks with a null event time, a null symbol or a symbol longer than six characters.
"""
