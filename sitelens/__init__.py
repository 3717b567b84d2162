"""sitelens: Spark jobs for analysing web crawls and building offline site copies.

The library works on tables of captured pages, HTTP responses, crawl scopes and
module catalogs.  Every job is a function from DataFrames to DataFrames, so jobs
compose with ``DataFrame.transform`` and run unchanged on one site or many.

Subpackages:

* ``sources``   -- explicit table schemas, keyed-JSON import/export, HTML folders,
  file-tree output and bulk HTTP fetching.
* ``functions`` -- Column helpers for URLs and sizes, and the per-document HTML
  helpers used inside Arrow batches.
* ``operators`` -- the link graph, redirects, inventory, site analytics, site
  trees, catalogs and offline-copy steps.
* ``plans``     -- whole jobs that chain operators and write their tables.
* ``streaming`` -- incremental and Structured Streaming versions of the jobs.
"""

from sitelens.session import ship_package

ship_package()

__all__ = ["ship_package"]
