"""pitchside: football match forecasting on Spark.

The package turns stored web pages into a match table, cleans and versions
the match archive, derives calendar, category and recent-form features,
trains random forests on a date split and compares the predictions for
both sides of a game.  Every step is a DataFrame job, so the same code
serves one league or thousands.

Sub-packages:

* ``sources``   -- declared table schemas, CSV and HTML page readers
* ``functions`` -- column expressions (labels, codes, dates, names)
* ``operators`` -- reusable DataFrame operators (current rows, windows,
                   dense ids, pairing, metrics, profiles)
* ``plans``     -- the jobs users run, each taking ``(spark, tables_dir)``
* ``streaming`` -- Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
