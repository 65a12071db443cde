"""claimsmith: a Spark-native claims warehouse.

Lands zipped CSV extracts of health-insurance claims, types and cleans patient,
hospital and physician claim records, builds a month-partitioned claims fact with
provider and date dimensions, checks the fact's quality and answers questions
about spending by state, diagnosis, time and patient age.

Every step is a DataFrame -> DataFrame function so that Catalyst plans the work
and Spark distributes it; see README.md for the module map.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
