"""courtside: Spark jobs that turn landed pages of a paginated basketball API into tables.

The landing tables hold raw API responses (one row per fetched page, records nested in
``data``).  The jobs here validate and de-duplicate those landings, keep the latest version
of every game and box-score line, and build the reports, dimensions and monitoring tables
that sit on top of them.  Everything is expressed as DataFrame operations so Spark plans,
partitions and spills the work.
"""

__all__ = ["schemas"]
