"""reelflow: a Spark-native ELT and analytics engine for film and TV catalogue feeds.

Daily CSV snapshots of titles and credits are loaded into raw tables, cleaned into
typed stage tables, and folded into three incrementally merged fact tables. Declared
data-quality rules are evaluated over every layer. All work is expressed with the
DataFrame and Structured Streaming APIs so that Catalyst plans it and executors run it.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
