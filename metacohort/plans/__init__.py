"""Whole jobs: each function takes ``(spark, data_dir)``, reads the tables it needs from that
folder and returns the result DataFrame. Jobs that must leave files behind write them under
:func:`metacohort.session.job_path`."""
