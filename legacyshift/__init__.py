"""legacyshift: Spark DataFrame operators for migrating legacy records into a relational model.

The package is organised by what the code works on:

* ``functions`` -- Column expressions (text cleaning, date and amount conversion, classifiers).
* ``operators`` -- schema-independent DataFrame operators (flattening, routing, lookups,
  ranking, surrogate keys, aggregates, constraint checks, comparisons, graph clustering).
* ``sources`` -- flat-file contracts, extracts with manifests, table stores, reference data.
* ``plans`` -- the vehicle-register and traffic-fine migration composed from the operators,
  its reconciliation and its reports.
* ``streaming`` -- incremental loading and running totals with Structured Streaming.
"""

__version__ = "0.1.0"
