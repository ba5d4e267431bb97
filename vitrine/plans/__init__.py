"""Multi-step jobs built from the operators: the admin's report documents
and the replay of a week of requests into new snapshots of every table."""
