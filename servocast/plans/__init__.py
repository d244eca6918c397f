"""Predefined queries over a data directory. Each is a function that takes ``(spark, data_dir)``.

A plan only wires tables to the operators and jobs that implement the logic. Intermediate outputs, such
as topics, quarantined data and models, are written to a new directory under ``spark.checkpoint.dir``.

Unless a plan states otherwise, a robot's *series* is the sum of the 19 training channels in each of its
stored frames that has a timestamp and is not idle, ordered by timestamp and then by load order.
"""
