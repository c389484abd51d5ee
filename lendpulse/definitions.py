"""Reference SQL definitions of the reports, in the DuckDB dialect.

Each package stores them in its `sql` folder. They define the expected result for `REPORTING_DATE`, favoring
clarity over scalability, and the tests validate the Spark jobs against them.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def definition(name: str) -> str:
    """Load `<name>.sql`, recursively replacing each `${other}` include with the query in `other.sql`."""
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise KeyError(f"expected one SQL definition of {name!r}, found {len(paths)}")
    sql = paths[0].read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(lambda match: definition(match[1]), sql)
