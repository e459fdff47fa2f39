"""feedmerge: integrate supplier feeds into a master table with Spark DataFrames.

Packages:

* :mod:`feedmerge.functions` - scalar text functions (Spark ``Column`` expressions);
* :mod:`feedmerge.operators` - DataFrame -> DataFrame operators (pivot, lookup,
  conform, merge, audit);
* :mod:`feedmerge.sources` - table readers, stage tables, CSV and workbook files;
* :mod:`feedmerge.plans` - whole jobs and reports over a folder of tables;
* :mod:`feedmerge.streaming` - Structured Streaming versions of the feed jobs.
"""

from feedmerge.spec import CAR_LISTINGS, FeedSpec

__all__ = ["CAR_LISTINGS", "FeedSpec"]
