"""Run one batch job from the command line and write its result as Parquet.

    python -m hostgraph <job> <tables_dir> <output> [name=value ...]

``<job>`` is a function of :mod:`hostgraph.jobs` (``python -m hostgraph list``
prints them); ``name=value`` pairs are its keyword parameters (integers are
converted).  The output folder must not exist yet: nothing is overwritten.
Spark settings come from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import inspect
import sys

from hostgraph import jobs
from hostgraph.session import build_session


def job_names() -> list[str]:
    """Public job functions: those taking ``(spark, tables_dir, ...)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and params[:2] == ["spark", "tables_dir"] and fn.__module__ == jobs.__name__:
            names.append(name)
    return sorted(names)


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str]) -> int:
    if len(argv) == 1 and argv[0] == "list":
        print("\n".join(job_names()))
        return 0
    if len(argv) < 3 or argv[0] not in job_names():
        print(__doc__.strip(), file=sys.stderr)
        return 2
    name, tables_dir, output, *pairs = argv
    params = dict(p.split("=", 1) for p in pairs)
    spark = build_session(app_name=f"hostgraph-{name}")
    result = getattr(jobs, name)(spark, tables_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
