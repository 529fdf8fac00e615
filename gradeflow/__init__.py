"""gradeflow: grade wine samples from lab measurements with Spark.

Read delimited lab files or any DataFrame of numeric measurements, profile
missing values, assemble and scale features, fit random-forest and
least-squares models, save and reload them as pipelines, score in bulk or as
a stream, and report accuracy and weighted F1 as DataFrames. All data work
runs on Spark; only fitted model parameters reach the driver.
"""

__version__ = "0.1.0"
