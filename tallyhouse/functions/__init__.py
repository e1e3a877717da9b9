"""Builders for scalar Spark SQL expressions.

Each function takes and returns SQL strings. Unlike a ``Column``, a string can also be used in a
view definition, so DataFrame jobs and SQL users share the same logic. Everything runs in the JVM.
"""
