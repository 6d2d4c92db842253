"""Jobs: layer stages and ready-to-run queries over a folder of input tables.

Each job function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the input
tables as ``<name>.parquet`` (``service_requests``, ``request_csv_lines``,
``request_updates``, ``agencies``), and returns a DataFrame.  Jobs that write tables
write them below a fresh folder under the session's checkpoint folder.
"""
