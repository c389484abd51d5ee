"""Reports implemented as DataFrame transformations. They maintain no tables and never read the system clock.

Each has a `run_` entry point that loads its inputs from a folder of Parquet tables. Unless a report states that
it counts distinct rows, inputs are not deduplicated, so duplicate rows count as they would in the source.
"""
