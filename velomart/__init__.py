"""velomart: a dimensional sales warehouse built from Spark DataFrame operators.

Layers, in the order a daily run executes them:

* ``sources``   - read raw extracts, export them as JSON, land JSON deliveries
  incrementally (bronze) with file lineage.
* ``operators`` - schema-agnostic building blocks: column conformance,
  named quality rules, newest-row selection, slowly changing dimensions,
  point-in-time joins, sales metrics and audit helpers.
* ``functions`` - Column expressions: surrogate keys, date keys, safe ratios,
  survey XML shredding and base64 geographic point decoding.
* ``plans``     - the sales model: cleansing jobs, dimensions, the internet
  sales fact, marts, reports and audits, plus the warehouse refresh.
* ``streaming`` - Structured Streaming jobs that keep the same tables current
  as files arrive.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
