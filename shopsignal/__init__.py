"""Event-time analytics for a web shop's clicks, requests, logins and orders, on PySpark."""

__version__ = "0.1.0"
