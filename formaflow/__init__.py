"""formaflow: Spark jobs for a training business's data.

The library loads feedback CSV exports, saved sessions and trainee API
responses and contract JSON files; validates them and quarantines bad
records; merges them into keyed tables with last-write-wins upserts;
checks integrity constraints; applies privacy rules; and serves reports.
Every step is a DataFrame transformation so that Spark plans, partitions
and shuffles the work.
"""

__all__ = ["runtime", "schema"]
