"""tessera: feature engineering and classification on Spark DataFrames.

Operators take DataFrames and return DataFrames. Estimators hand back the
fitted Spark model beside a DataFrame view of what it learned, so a model can
score other tables and its contents can be queried and joined.

Sub-packages:

- ``sources``: reading and cleaning the raw inputs (measurement lines, posts,
  token lists, survey answers, numeric samples).
- ``functions``: column expressions and small numeric helpers.
- ``operators``: the reusable feature, selection and model operators.
- ``plans``: end-to-end jobs that read tables by name from a folder, write
  their outputs and return a result DataFrame.
- ``streaming``: Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"
