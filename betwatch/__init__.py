"""betwatch: Spark-native monitoring of online-casino bet feeds.

The library is a set of DataFrame operators and jobs that answer the
questions a betting platform's monitoring asks every few minutes:

* is a game, or the whole platform, taking far fewer bets than usual;
* is a game paying out far above its target, even without its top winner;
* has a game that is normally busy gone silent;
* what share of the last minute's rows has an empty or unknown key;

plus the change-data snapshots, duplicate-proof rollups, alert state
tracking, backtests and reconciliations these detectors rely on, in batch
and with Structured Streaming.

Sub-packages:

* ``sources``   - declared schemas, table readers, current-state dimensions,
                  ingestion and upsert jobs, storage locations.
* ``functions`` - column expressions: time buckets, exact rounding, message
                  formatting.
* ``operators`` - reusable DataFrame -> DataFrame building blocks.
* ``plans``     - end-to-end jobs that read tables from a folder and return
                  (and where needed write) their result.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["config"]
