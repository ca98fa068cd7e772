"""Column-level functions: decoding, normalising, hashing and time bucketing.

Every function returns a ``Column`` built from Spark's built-in expressions, so
it runs inside whole-stage code generation with no Python in the task.
"""
