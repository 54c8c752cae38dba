"""villus: Spark jobs that turn animal-microbiome lab tables into per-study datasets.

Modules:

* ``villus.sources``   read the ten lab tables (Parquet snapshot or JDBC) and stage snapshots
* ``villus.functions`` column functions for sample IDs, merging and naming
* ``villus.operators`` scoping, grouping, label maps, joins, ordering
* ``villus.plans``     the dataset builds, their steps, and publishing
"""
