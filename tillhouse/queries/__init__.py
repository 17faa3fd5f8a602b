"""Every job and report as a function of a session and a data folder.

The folder is a warehouse or holds `<table>.parquet` files, and is only read. Jobs that load tables
work on a trial warehouse in the cluster's shared scratch folder and return what they wrote there.
Results that have one right answer are also stated in DuckDB SQL, in the `_sql` module beside each
query's own. The tests compare the two.
"""
