"""Named jobs.  Each takes ``(spark, data_dir)``, reads the landed tables of
``data_dir`` and returns a DataFrame; jobs that keep a table also write it to
the lake (see ``bedcast.session.lake_dir``)."""
