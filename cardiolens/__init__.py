"""cardiolens: heart-disease risk analytics on Spark DataFrames.

The package cleans and encodes patient tables, splits and scales them, trains
and saves random forests, evaluates them, profiles the data, validates and
scores incoming records in bulk or as streams, and applies the calculator's
blood pressure, BMI and combined-risk rules as native Column expressions.

Layout:
    sources/    reading and writing tables, CSV files, reports and models
    functions/  Column -> Column expressions (rules, parsing, rounding, risk)
    operators/  DataFrame -> DataFrame building blocks and ML stages
    plans/      end-to-end jobs, one function per named query
    streaming/  Structured Streaming jobs with restartable, exactly-once sinks
"""

__version__ = "0.1.0"
