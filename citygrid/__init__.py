"""citygrid: clean unlike city data feeds, put them on one time x place grid, align and correlate them.

Every public function takes and returns Spark DataFrames (or paths), so each step stays a lazy
logical plan that Catalyst optimises as a whole and that runs unchanged from one laptop core to a
large cluster.

Layout:

* ``sources``   raw feed schemas, readers and writers (Parquet and CSV exports, feature sinks)
* ``functions`` column expressions: blank tests, label fills, number and date parsing, keys
* ``operators`` reusable DataFrame operators: grid aggregation, roll-ups, alignment, statistics,
  latest-version merges, as-of and nearest-place joins
* ``plans``     the feed jobs and the cross-feed analyses built from those operators
* ``streaming`` micro-batch versions of feed jobs that keep results current as rows land
"""

__version__ = "0.1.0"
