"""Predefined queries over a dataset.

Each public function takes a session and a dataset directory (see ``sources.dataset``), runs one
operator or job with default settings, and returns a DataFrame. Job output is written to scratch
space; call the job directly to keep it.

Each ``*_sql`` module defines the expected results of its companion query module in DuckDB SQL.
"""

SHORT_LIST = 3
FULL_LIST = 10
