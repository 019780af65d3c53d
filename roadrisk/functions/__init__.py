"""Column rules, all made of built-in expressions.

Arguments are column names or SQL expressions, and default to the columns of the party record.
"""
