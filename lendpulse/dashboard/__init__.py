"""The published dashboard: its JSON document, its stored series and the jobs that refresh them."""
