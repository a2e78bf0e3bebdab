"""Complete jobs over the tables of a data folder.

Every public function here takes ``(spark, data_dir)`` plus keyword
parameters with the platform's defaults, and returns a DataFrame. Jobs that
write (processed tables, logs, models) write under the session's working
folder (see ``riskloom.session.workspace``) and return what they wrote.
"""
