"""Column expressions: parsing, cleaning rules and stable ids.

All of them are built from Spark's built-in functions, so they run inside
whole-stage code generation and never leave the JVM.
"""
