"""fleetlens: fleet telematics and fuel analytics as Spark DataFrame jobs.

Every job is a function from DataFrames to a DataFrame. Only ``fleetlens.sources``
touches storage, and no job creates a SparkSession.
"""

__version__ = "0.1.0"
