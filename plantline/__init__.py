"""plantline: factory production reporting on Spark.

Loads spreadsheet production reports into typed bronze tables, checks every
row against severity-graded quality rules, routes rows to validated or
quarantine tables, and builds a star schema of work orders, stoppages and
scrap plus a flat feature table.  Every step is a DataFrame transformation, so
the same code runs on a laptop and on a large cluster.
"""

from plantline.config import RunConfig, Thresholds

__all__ = ["RunConfig", "Thresholds"]
