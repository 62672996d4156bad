"""tablewash: turn raw landed files into clean, analysis-ready tables on Spark.

The library is organised in layers:

* ``tablewash.functions`` -- ``Column -> Column`` builders (lenient number and date
  parsing, text normalisation, flag mapping, display formatting).
* ``tablewash.sources`` -- readers that turn landed text (delimited lines, CSV with a
  header per file, SQL dump lines) into all-string raw rows, and the table writers.
* ``tablewash.operators`` -- DataFrame operators: validation rules and reports,
  cleaning steps and null policies, profiling aggregates, distributed ranking.
* ``tablewash.plans`` -- table presets and the composite batch jobs (ingest, clean,
  the whole raw-to-silver workflow, quality reports).
* ``tablewash.streaming`` -- the same landing and cleaning as restartable
  Structured Streaming jobs.

Every operator is a lazy DataFrame transformation built from Spark's built-in
functions, so Catalyst plans and code-generates the work; nothing creates or stops
a session.
"""

__version__ = "0.1.0"
