"""Column expressions: category bins, IR channels, steering and pose defaults.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and work unchanged on batch and streaming DataFrames.
"""
