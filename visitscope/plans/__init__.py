"""Jobs: each reads a folder of input tables and runs one report or multi-step task.

Every job takes ``(spark, folder, **parameters)``; parameters default to the
values the reports are usually run with.
"""
