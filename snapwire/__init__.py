"""snapwire: publish relational table snapshots as schema-tagged Avro messages, on Spark.

The library reads source snapshots (JDBC or files), conforms each table to its Avro
contract, converts it to the Avro wire form, encodes and frames every row, and routes
the messages to one topic per table.  Around that core it offers contract and manifest
checks, delivery-receipt reports, staged exactly-once publishing and snapshot refreshes.

Sub-packages:

* ``functions`` - column functions (wire conversions) and per-row helpers for Avro
  schemas and manifests.
* ``operators`` - DataFrame -> DataFrame steps: conform, encode, frame, route, reports.
* ``sources`` - snapshot, contract, registry and JDBC readers.
* ``sinks`` - message sinks (Kafka, file outbox) and atomic folder publication.
* ``plans`` - whole jobs composed from the operators.
* ``streaming`` - Structured Streaming jobs.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Send snapwire's functions to Python workers by value, so executors need not install it."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
