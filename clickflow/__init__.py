"""clickflow: Spark jobs for e-commerce clickstream events.

The package reads shop event documents (an export of the event store, binary
dumps of it, or a message topic), checks them against the event contract,
replays or exports chosen fields, and turns successful checkouts into
per-product sales totals for each currency token.

Every transformation is a ``DataFrame -> DataFrame`` function that composes
with ``DataFrame.transform``; sources and sinks stay at the edges.
"""

__version__ = "0.1.0"
