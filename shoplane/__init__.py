"""shoplane: an online shop's catalog, order, lifecycle, user and sales-report jobs on Spark.

``operators`` hold the DataFrame operators, ``plans`` the jobs that read a
folder of shop tables and write their results, ``streaming`` the Structured
Streaming versions, ``sources`` the readers and writers, and ``functions`` the
shared column expressions.
"""
