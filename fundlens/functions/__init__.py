"""Column rules: per-row expressions that run inside Spark's generated code.

Each function takes and returns a ``Column`` so the rules compose into
``select``/``groupBy`` plans without any Python evaluation on executors.
"""
