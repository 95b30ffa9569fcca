"""Column expressions: every rule that looks at one value of one row.

Each function returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so the work stays inside whole-stage code generation.  The only
Python-side helpers are in :mod:`corpusforge.functions.codecs` (gzip and
charsets Spark cannot read).
"""
