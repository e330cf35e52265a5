"""civitas: registry and official-statistics data processing on Apache Spark.

The library cleans and identifies public-body registry drops, flattens JSON-stat
statistical cubes into long tables, flags obligation phrases in legal text,
builds national indicators and regional comparisons with coverage and
sample-size flags, keeps source provenance, and audits its published tables.

Every operator is a plain function from ``Column`` to ``Column`` or from
``DataFrame`` to ``DataFrame`` so that Catalyst sees one declarative plan:

* ``civitas.functions`` -- column expressions (text, codes, ids, parsing, flags)
* ``civitas.sources`` -- landed inputs: tables, manifests, cubes, workbooks, files
* ``civitas.operators`` -- table transforms, aggregates, history and audits
* ``civitas.plans`` -- jobs that read a folder of landed tables and publish tables
* ``civitas.streaming`` -- the same jobs fed incrementally by Structured Streaming
"""

__version__ = "0.1.0"
