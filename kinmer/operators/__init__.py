"""Search and graph operators shared across jobs. They take and return DataFrames.

A *sequence table* has the columns `id` (a non-null string or integer) and `sequence`. A search
matches the rows of one sequence table, the *queries*, against the rows of another, the *targets*.
"""
