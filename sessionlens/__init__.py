"""sessionlens: Spark jobs over coding-assistant conversation logs.

The library reads a tree of JSON Lines session logs (or a table holding one
row per log line), builds a catalog of domains, projects and sessions, answers
listing, timeline, search, activity and token-usage questions as DataFrames,
and maintains a store of extracted facts ("memories") with vector retrieval
and consolidation.  Every function takes and returns Spark DataFrames, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"

SCHEMA_VERSION = "1.0.0"
