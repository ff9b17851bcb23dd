"""tabrisk: binary risk modelling on Spark DataFrames.

The package covers the whole life of a screening-risk model on large tables:
ingesting delimited files and workbooks, checking data quality, curating a
training table, stratified splitting, imputing / scaling / one-hot encoding,
mutual-information feature selection, tuning logistic, random-forest and
gradient-boosted classifiers, evaluating and monitoring deployed models,
int8 quantization of linear models, and batch or streaming scoring into
risk tiers.  Everything runs as DataFrame / Spark ML / Structured Streaming
plans; only fitted statistics and model parameters reach the driver.
"""

__version__ = "0.1.0"
