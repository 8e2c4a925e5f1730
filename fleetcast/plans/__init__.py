"""The fleet's jobs.  Each public job takes ``(spark, tables_dir)`` plus keyword
parameters and returns a DataFrame; jobs that maintain a table write it under
the session's shared folder (see ``fleetcast.session``)."""
