"""loglens: access-log analytics on Spark.

Loads web server access logs into a content-keyed table that is safe to
reload, keeps a versioned cell store of them, totals requests and bytes per
host, and reports how a host's request count correlates with the bytes it
receives. Everything is DataFrame-in, DataFrame-out on built-in Spark
expressions.
"""

__version__ = "0.1.0"
