"""The reports, as functions from DataFrames and parameters to a DataFrame.

Operators never collect, never read paths and never write; the jobs in
``visitscope.plans`` bind them to tables.
"""
