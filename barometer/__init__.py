"""barometer: Spark-native processing of keyed, timestamped weather readings.

Readings travel as JSON messages on a topic, are archived as headerless CSV
part files behind a catalog table, and feed a board of the latest reading per
watched city.  Every job here is a chain of DataFrame transformations that
Catalyst plans; streaming jobs use Structured Streaming with checkpoints.

Sub-packages:

* ``functions`` -- Column builders (payload decoding, canonical names, clocks).
* ``sources``   -- topic, archive, response and refresh-log readers.
* ``operators`` -- reusable DataFrame -> DataFrame steps.
* ``plans``     -- the named reports and boards, one function per query.
* ``streaming`` -- micro-batch jobs: archive, live state, upserts, dedupe.
"""

__version__ = "0.1.0"
