"""clipscope: Spark-native analytics for video metadata and viewer comments.

The library is a set of DataFrame -> DataFrame operators (``operators``), the
column expressions they are built from (``functions``), readers and writers for
saved tables and landed API response pages (``sources``), multi-step batch jobs
(``plans``) and Structured Streaming jobs (``streaming``).
"""

__version__ = "0.1.0"
