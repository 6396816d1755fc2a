"""Sales analytics on Spark: reporting datasets, dashboard KPIs and their refresh.

``salesdeck.jobs`` holds ready-to-run jobs taking ``(spark, source_dir)``;
``salesdeck.plans`` the composable functions over a ``Sources`` bundle;
``salesdeck.sources`` reading and publishing; ``salesdeck.streaming`` the
continuously maintained datasets; ``python -m salesdeck`` the command line.
"""
