"""Operators for preparing language-model training text.

Each module holds one operator on DataFrames and the job that applies it to the
landed tables. Operators read only the columns they are told to, so extra columns,
whatever their names, never clash with what an operator computes.
"""
