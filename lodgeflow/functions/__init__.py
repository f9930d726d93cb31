"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation; nothing runs row by row in Python.
"""
