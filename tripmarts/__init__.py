"""tripmarts: taxi-trip marts, checks, monitors and analytics as Spark jobs.

Subpackages:

- ``functions``  column expressions (typing, keys, labels, derived measures)
- ``sources``    loading the monthly trip files and the zone lookup; stored tables
- ``operators``  DataFrame-to-DataFrame building blocks
- ``plans``      named jobs over a folder of input tables
- ``streaming``  the same work as Structured Streaming jobs
"""

__version__ = "0.1.0"
