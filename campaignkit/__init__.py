"""Campaign tagging and campaign performance on Spark.

Subpackages: ``sources`` (report, rule sheets, creatives, review sheet,
tables), ``functions`` (column expressions), ``operators`` (DataFrame
transforms), ``plans`` (the daily job and ready-to-run jobs) and
``streaming`` (continuous funnel and creative tagging).
"""
