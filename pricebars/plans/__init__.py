"""Named jobs over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``{root}/{name}.parquet``), reads what it needs with the declared schemas and
returns the result DataFrame; the clock and run id are keyword arguments.
"""
