"""SQL statements (DuckDB dialect) that state the result of some jobs
independently of Spark, over the tables registered as views under their own
names.  Tests compare each job with its statement."""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
