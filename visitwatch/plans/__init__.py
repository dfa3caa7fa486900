"""Jobs: bind the tables of a folder to operators, and publish daily tables and snapshots."""
