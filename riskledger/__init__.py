"""riskledger: operational-risk incident analytics as Spark DataFrame operators.

The library cleans and de-duplicates incident register exports, builds the
fact table and layered (bronze, silver, gold) tables, computes the KPIs and
reports a risk team reads, flags outlying losses, and classifies free-text
incident reports into Basel event types with keyword rules, recorded model
replies or a learned text model.

Sub-packages:

* ``functions``  -- Column -> Column building blocks (parsing, text, rules).
* ``operators``  -- DataFrame -> DataFrame steps (cleaning, reports, ...).
* ``sources``    -- readers and writers for tables, CSV and JSON records.
* ``plans``      -- end-to-end batch jobs that read, transform and publish.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
* ``jobs``       -- one ``(spark, data_dir) -> DataFrame`` function per report.
* ``session``    -- a SparkSession with the settings the jobs are designed for.

Run one from the command line with ``python -m riskledger <name> <data_dir>``.
"""

__version__ = "0.1.0"
