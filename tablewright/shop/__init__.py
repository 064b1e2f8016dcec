"""The warehouse of a web shop, built with the library.

Each job takes a session and the folder that holds the shop's source tables, and returns its result
as a DataFrame. Its tables go into a new database in the shared scratch folder. A recurring job also
takes a ``database`` of your own, in which it goes on from where its last run ended.
"""
