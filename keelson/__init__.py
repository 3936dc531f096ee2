"""keelson: contract-driven ingestion for a retail data lake, written as Spark jobs.

A dataset contract names a source (a database table or landing-zone files), its declared
fields and keys, a load mode (full or above a watermark) and where its rows land.  The
package turns those contracts into DataFrame jobs: incremental and full extracts, keyed
JSON encoding, topic publishing and consumption, date-partitioned JSON-lines landing,
a run ledger, quality checks with quarantine, and read-back, compaction and
reconciliation of what has landed.

Subpackages:

* ``functions`` - column expressions (wire encodings, JSON field access, date parsing).
* ``sources``   - readers for the source table, landing-zone files, topics and the lake.
* ``operators`` - DataFrame-to-DataFrame steps (extracts, checks, batching, statistics).
* ``plans``     - end-to-end loads that write to the lake and the ledger.
* ``streaming`` - Structured Streaming landings over a topic.
"""

__all__ = ["session", "contracts", "tables"]
