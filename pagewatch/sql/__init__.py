"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each `NAME.sql` computes the result of the job `NAME` with its default
parameters over the landed tables, registered as views under their table
names. The tests run these in DuckDB and compare them with the Spark jobs.
`{{flat_events}}`, `{{views}}` and `{{sse}}` expand to the shared
flat-event query, the CTEs of the five keyed views and the CTEs that
extract message payloads from captured frames.
"""

from __future__ import annotations

from importlib import resources

_PRELUDES = ("views_prelude", "flat_events", "sse_prelude")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The reference SQL of job `name`, with shared parts expanded."""
    text = _strip_comments(_read(name))
    text = text.replace("{{views}}", _strip_comments(_read("views_prelude")))
    text = text.replace("{{sse}}", _strip_comments(_read("sse_prelude")))
    return text.replace("{{flat_events}}", _strip_comments(_read("flat_events")))


def names() -> list[str]:
    """Jobs that have reference SQL."""
    found = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in found if n not in _PRELUDES)
