"""Lacuna measures knowledge graph completeness with Apache Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions and ``operators`` provides
DataFrame transformations. ``plans`` and ``streaming`` compose these into jobs, each of which takes
a session and a directory of input tables.
"""
