"""skyops: Spark jobs for operational data of a cloud estate.

Monitoring samples, metered usage priced against tiered rate cards, machine
inventory snapshots, a registry of message hubs with lifecycle events and
capacity pools, raw storage access logs, XML order messages, stored web pages,
JSON template documents and message streams, all processed as DataFrame plans
that Catalyst optimises and executors run in parallel.

Subpackages:

* ``functions`` -- column expressions shared by the operators (time buckets,
  tier pricing) and the lenient HTML link reader used inside tasks.
* ``operators`` -- DataFrame -> DataFrame transformations by domain.
* ``sources``   -- readers and writers for files and databases.
* ``streaming`` -- Structured Streaming jobs.
* ``plans``     -- ready-made queries over a folder of tables.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
