"""menagerie: a Spark-native ELT engine for a paged creature catalog.

The package turns listing responses and detail documents of a paged REST
catalog, and JSON snapshot files landed in an object store, into a galaxy
schema of seven storage tables and four analytical marts.

Layout:

* ``functions`` - column expressions (JSON paths, URL ids, version history).
* ``operators`` - domain-free DataFrame building blocks (latest-by, surrogate
  keys, neighbour gaps, global numbering).
* ``sources`` - readers and writers: fetch logs, the paged listing, landed
  snapshot files, snapshot sinks and a live paged-API data source.
* ``plans`` - the normalisation, load, mart and refresh jobs composed from
  the blocks above.
* ``streaming`` - Structured Streaming forms of landing and loading.
* ``jobs`` - one runnable entry point per job, taking a session and the
  folder that holds the input tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
