"""marketlens: estimate players' market value from their history, on Spark.

The library turns a player register, a club register, dated valuations and
per-game appearances into a yearly feature table, compares least-squares,
lasso, ridge and principal-components regression with repeatable
cross-validation and a holdout set, and scores encoded requests in batch or as
a stream.  Every step is a Spark DataFrame plan; model fitting reduces the rows
to small moment matrices on the executors, so the driver only ever receives
aggregates whose size depends on the feature count, never on the row count.
"""

from marketlens.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
