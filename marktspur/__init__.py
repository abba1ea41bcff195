"""marktspur: Spark jobs that track a classified-ad marketplace.

Captured result pages go in; typed sightings, price snapshots, the current state of
every listing, lifecycle verdicts (sold, reposted, pushed out), deal alerts and run
health reports come out.  Every job is a function from DataFrames to a DataFrame, so
Catalyst plans it end to end; only the HTML pass runs Python inside the tasks.
"""

__version__ = "0.1.0"
