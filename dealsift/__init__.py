"""dealsift: Spark jobs that turn crawled blog posts about restaurant deals into
ranked, conformed, place-enriched and labelled tables.

The library is a set of ``Column -> Column`` helpers (:mod:`dealsift.functions`),
``DataFrame -> DataFrame`` operators (:mod:`dealsift.operators`), readers and
writers (:mod:`dealsift.sources`), whole jobs over a folder of tables
(:mod:`dealsift.plans`) and Structured Streaming jobs (:mod:`dealsift.streaming`).
Every remote service of a classic crawler (search, page fetch, place lookup,
language model) is replaced by a table of recorded calls or a join.
"""

__version__ = "0.1.0"
