"""riskframe: credit-risk feature engineering, profiling, selection and
boosted-tree modelling as Spark DataFrame jobs."""

__version__ = "0.1.1"
