"""cohortwise: subscription-business analytics as Spark DataFrame jobs.

The package turns four event tables (accounts, MRR changes, marketing touches,
payments) and a price list into retention curves, churn trends, acquisition cost,
lifetime value, channel attribution and a churn-risk model.  Every operator is a
function from DataFrames to a lazy DataFrame, so Catalyst plans the whole job and
the same code runs on a laptop or a cluster.

Layout:

* ``sources``   typed readers, schemas and de-duplication of the input tables
* ``functions`` column expressions shared by the operators (calendar months, ...)
* ``operators`` the analytic building blocks (retention, economics, attribution, ...)
* ``plans``     end-to-end batch jobs (dashboard refresh, churn scoring, loads)
* ``streaming`` Structured Streaming jobs over arriving touches, payments and changes
* ``jobs``      one function per published result, taking ``(spark, tables_dir)``
"""

from datetime import date

#: Evaluation date the analyses use unless told otherwise.
DEFAULT_AS_OF = date(2024, 6, 30)
