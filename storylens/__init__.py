"""storylens: daily link-sharing news analytics on Apache Spark.

The library selects stories from ranked feed pulls, lands them as dated raw
JSON, enriches them with posting time, domain and story type, gates every
stage with data-quality checks, loads them insert-only into a stories table,
maintains a daily statistics roll-up and answers dashboard questions.  Every
operator is a function from DataFrame to DataFrame, so Catalyst plans the
whole job and the work scales out with the cluster.
"""

__version__ = "0.1.0"
