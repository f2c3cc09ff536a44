"""Plans: the batch statistics jobs (``jobs``), ready-made queries over a folder of landed tables
(``queries``) and DuckDB statements that state what those queries return (``check_sql``)."""
