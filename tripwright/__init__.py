"""tripwright: a Spark-native ELT and analytics engine for taxi-trip records.

Daily CSV and JSON drops and a stream of JSON trip messages are validated,
typed and appended to one day-partitioned staging table; an incremental
mart adds trip durations, kilometres and zone and payment names; reports
read the mart and staging.  Every job is a DataFrame plan that Spark
partitions, shuffles and optimises.
"""

__version__ = "0.1.0"
