"""The shop's jobs and reports, grouped by domain.

Each module provides up to four kinds of function:

* DataFrame transformations, which compose with other Spark code;
* ``backfill_*`` and other batch jobs, which read input paths and overwrite an output;
* ``live_*`` streaming jobs, which return a :class:`~shopsignal.streaming.job.LiveJob`;
* reports, which take ``(spark, data_dir)`` and return a result for a directory of all feeds.

Each domain's ``sql`` module defines the same results in plain SQL, and the tests compare the two.
"""
