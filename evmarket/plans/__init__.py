"""Jobs: each reads the input tables under a root folder and returns one result DataFrame.

Every job takes ``(spark, root)`` plus keyword parameters with the defaults of the analysis.
"""
