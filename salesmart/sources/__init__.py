"""Where rows come from and where they go.

Landed files are read as raw lines keyed by (file_name, line_no): either from line
tables that keep every delivered line, or straight from folders of delivered text
files. The fact table is created, staged and replaced through the session catalog.
"""
