"""Release names and years derived from dump file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_from_path(path: Column | str) -> Column:
    """The four ASCII digits after a leading 'v' of the first path component, else null.

    'v2016/mono/es.txt.gz' and 'v2018-es.txt' give '2016' and '2018';
    'vNEW/mono/es.txt.gz' gives null, so its file is rejected.
    """
    first = F.substring_index(_col(path), "/", 1)
    year = F.regexp_extract(first, r"^v([0-9]{4})", 1)
    return F.when(year != "", year)


def dump_name(path: Column | str) -> Column:
    """Flat dump name: 'R/mono/X.gz' gives 'R-X'; a name without '/' loses a final '.gz'."""
    p = _col(path)
    base = F.regexp_replace(F.substring_index(p, "/", -1), r"\.gz$", "")
    # The release folder is the third component from the end: R in R/mono/X.gz.
    release = F.substring_index(F.substring_index(p, "/", -3), "/", 1)
    return F.when(F.instr(p, "/") > 0, F.concat(release, F.lit("-"), base)).otherwise(base)


def year_from_name(name: Column | str) -> Column:
    """Characters 2 to 5 of a dump name when they are four ASCII digits after 'v'."""
    n = _col(name)
    year = F.substring(n, 2, 4)
    return F.when(n.startswith("v") & year.rlike(r"^[0-9]{4}$"), year)


def file_name(path: Column | str) -> Column:
    """The part of a path after the last '/'."""
    return F.substring_index(_col(path), "/", -1)
