"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` computes, over the raw tables registered as views under
their own names (``touchpoints``, ``ad_spend``, ``journey_lines``,
``campaign_catalog``), the same result as the job of that name, written the
straightforward single-machine way. The tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
