"""The jobs. Each takes a session and the folder that holds the tables, and returns its result.

A job that writes files, topics or models also takes ``out_dir``. Left out, it is a fresh folder on
shared storage. Given again, it lets the job replace its earlier outputs or resume its stream.

Beside each module, ``<module>_sql`` states the same results in plain DuckDB SQL, for the tests.
"""
