"""racefold: road-race listings from many publishers folded into one event table.

The package is a set of Spark jobs. Raw payloads land in a partitioned raw layer,
an incremental gate picks what changed, per-source parse jobs turn payloads into
one common row shape, rows sharing a canonical key are consolidated and upserted,
duplicates across sources are found by blocking and evidence-weighted scoring,
gaps are filled from gazetteers and page text, price and status changes become a
notification feed, and quality checks and search queries run over the result.

Sub-packages:

- ``functions``: column expressions (name keys, slugs, distances, dates, JSON, HTML)
- ``sources``: table reads and the raw layer
- ``operators``: the jobs, one module per concern
- ``plans``: multi-step runs (daily load, dedup run, gold load)
- ``streaming``: Structured Streaming versions of the gate and the change feed
"""

from racefold.session import build_session, run_defaults

__all__ = ["build_session", "run_defaults"]
