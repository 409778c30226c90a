"""Ready-made jobs.

Every job is a function of a session and ``data``, the folder that holds the input tables, and
returns a DataFrame. Jobs that store something also take an ``output`` folder.
"""
