"""jobfeed: find job announcements in social and chat feeds with Spark.

The package turns saved feed pages, landed post tables and chat sheet exports
into a staged table of posts, a cleaned and flagged ``dim_jobs`` table and a
weekly trend mart, and offers search, quality checks and feed analytics on
top.  Everything is a Spark DataFrame transformation; nothing is collected to
the Spark driver.
"""

__version__ = "0.1.0"
