"""pagewatch: page-creation analytics on Spark.

Ingests wiki page-creation events (landed archive, topic records or captured
server-sent-event frames), keeps five keyed views of them, computes the hourly
reports and answers the serving queries, all as DataFrame functions that
Catalyst plans and Spark runs at any scale.
"""

__version__ = "0.1.0"
