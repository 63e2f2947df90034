"""tabprobe: profile, score, clean and repair tables with Spark.

The library works on plain Spark DataFrames. Every operator takes a DataFrame
and returns a DataFrame (or a small result object holding DataFrames), so it
composes with the rest of a Spark job and lets Catalyst plan the work.
"""

__version__ = "0.1.0"
