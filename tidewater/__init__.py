"""tidewater: Spark-native ingestion and data-preparation jobs.

The package is organised the way a Spark job is: ``sources`` read tables,
files and message-topic archives; ``functions`` hold column expressions;
``operators`` are reusable DataFrame-to-DataFrame steps; ``sinks`` write
results; ``plans`` assemble the jobs and reports; ``streaming`` holds the
Structured Streaming variants.  Every job takes the caller's SparkSession
and never sets a master or stops the session.
"""

__version__ = "0.1.0"
