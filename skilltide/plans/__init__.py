"""Predefined queries over a folder of tables, each called as ``query(spark, folder)``.

Queries compose readers, operators and workflows. They never modify the input folder: a query that
writes uses a copy under ``spark.checkpoint.dir``. Where a query can be expressed in plain SQL, its
SQL specification is stored next to its module; see :mod:`skilltide.plans.specifications`.
"""
