"""Named queries. Each takes a session and a directory of captured tables and returns a DataFrame.

Queries that write tables use a scratch directory; call the underlying job to set the output path.
Streaming queries replay the captured data in batches, stopping and resuming the job in between.
Each module has a companion `<module>_sql` with the equivalent DuckDB SQL, used by the tests.
"""
