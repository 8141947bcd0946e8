"""Transaction-risk analytics on Spark.

The package reads ERP transaction tables, labelled card-payment files and
service tables, derives model features, trains and applies fraud models,
evaluates the risk rules into alerts, maintains vendor risk state and the
alert lifecycle, and answers the reporting questions of a fraud desk, all as
DataFrame jobs that Catalyst plans and Spark runs at cluster scale.

Layout:

* ``sources``   - table readers, request parsing, validation, sinks
* ``functions`` - Column expressions (features, bands, rules)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - the jobs users run: ``job(spark, data_dir, **params)``
* ``streaming`` - Structured Streaming versions of the service paths
"""

__version__ = "0.1.0"
