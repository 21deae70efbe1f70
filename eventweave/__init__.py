"""eventweave: batch and streaming user-event analytics on Spark DataFrames.

The library cleans and types raw event text, quarantines invalid lines,
deduplicates, enriches events from dimension tables, counts, ranks and
windows per user, lays data out on storage and maintains clean tables
incrementally.  Every operator is a function from DataFrames to a DataFrame
built from Spark's own expressions, so Catalyst plans and Tungsten runs it.

Subpackages:

* ``functions`` - column expressions (lenient parsing, text normalisation).
* ``sources``   - table schemas and readers, generated and inline tables,
                  Parquet and object-store sinks.
* ``operators`` - cleaning, joins, aggregates, windows, dimensions, layout,
                  reuse, sketches and incremental merges.
* ``plans``     - the named analytics jobs, each a function of
                  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the cleaning, counting,
                  enrichment and deduplication jobs.
"""

__version__ = "0.1.0"
