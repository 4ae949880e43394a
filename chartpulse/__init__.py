"""chartpulse: rank-chart analytics and top-10 prediction as Spark jobs.

The package turns raw chart observations (a video's rank at each poll) into
rank-change histories and per-video targets, joins them with channel counters
and stored title and thumbnail vectors, summarises and clusters the result, and
trains, evaluates and batch-scores classifiers with MLlib.

Layout:

* ``sources``   -- reading the input tables with declared schemas, CSV and
                   thumbnail import/export, the thumbnail download job.
* ``functions`` -- column expressions (title cleaning, date parsing, bands).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``ml``        -- feature preprocessing estimators, training, scoring.
* ``streaming`` -- incremental versions of the rank and channel tables.
* ``plans``     -- end-to-end jobs of ``(spark, data_dir)`` that read the
                   tables by name, run the operators and return a DataFrame.
"""

__version__ = "0.1.0"
