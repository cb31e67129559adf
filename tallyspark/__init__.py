"""tallyspark: questionnaire analytics as Spark DataFrame operators.

Frequency and multiple-response tables, top-box scores, segment profiles,
priority-versus-fulfilment gaps, Spearman correlations and nonparametric
significance tests, computed from coded survey exports on Spark.
"""

from tallyspark.spec import DEFAULT, Questionnaire

__all__ = ["DEFAULT", "Questionnaire"]
__version__ = "0.1.0"
