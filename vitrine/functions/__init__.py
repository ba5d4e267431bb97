"""Column expressions shared by the jobs: output shaping, time zones, JSON
fields of request bodies, prices and validation rules."""
