"""Whole jobs: each reads the landed tables from a folder and returns its result DataFrame.

Every job has the signature ``job(spark, tables_dir)``; ``tables_dir`` holds
one Parquet table per landed feed (``toots``, ``tweets``, ``slack_messages``,
``status_pages``, ``search_pages``, ``post_labels``).
"""
