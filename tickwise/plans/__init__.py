"""Ready-made jobs.

Each job takes ``(spark, tables_dir)``: it reads the raw tables of the store at
``tables_dir`` (see :mod:`tickwise.sources.tables`), runs the operators and
returns the result DataFrame without collecting it. Jobs that need "now" use
:func:`tickwise.config.as_of_time`; jobs that write do so under
:func:`tickwise.config.run_dir`.
"""
