"""punchclock: timesheet ingestion, validation and reporting on Apache Spark.

Delivered employee and shift files are staged all-or-nothing per file, every staged row
is judged by nine row rules, accepted rows are published to clean tables together with a
numbered violation log, and monthly absence, hours and overtime reports (plus a family of
all-months analytics) are computed as DataFrame plans.
"""

__all__ = ["session", "schemas"]
