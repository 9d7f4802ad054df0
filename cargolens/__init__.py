"""cargolens: change-event analytics for freight feeds on Spark.

The library turns snapshot-diff feed files into signed customer messages,
enriches a shipment status change stream into a tracking ledger, maintains
the subscription and event-type tables, and offers general table operators
(as-of joins, rolling statistics, reshaping, text and time transforms).
Every job is a plain ``DataFrame -> DataFrame`` function so the same code
runs in batch and inside Structured Streaming micro-batches.
"""

from cargolens.session import build_session, checkpoint_dir
from cargolens.tables import read_table

__all__ = ["build_session", "checkpoint_dir", "read_table"]
