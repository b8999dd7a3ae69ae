"""cardioscope: heart-disease risk analytics on Spark.

Cleans and profiles health-survey records, summarises risk factors for saved
dashboard cohorts, prepares model features, trains and compares classifiers,
and decodes, scores and summarises the live record topic, all as Spark
DataFrame, MLlib and Structured Streaming jobs.
"""

__version__ = "0.1.0"
