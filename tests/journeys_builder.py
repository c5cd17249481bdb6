"""Build small touchpoint tables from journeys written as text, for tests.

``"a > b > direct($100)"`` is one user's touches an hour apart: clicks on
``a`` and ``b``, then a conversion worth 100 on ``direct``. The rows are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re

from touchcredit.schemas import TOUCHPOINTS

_TOUCH = re.compile(r"^(?P<channel>.+?)(?:\(\$(?P<value>[0-9.]+)\))?$")
START = dt.datetime(2025, 1, 1, 8, 0, 0)


def touch_rows(journeys: list[str], first_user: int = 1, user_ids: list[int] | None = None):
    rows = []
    event_id = 1
    for k, journey in enumerate(journeys):
        user_id = user_ids[k] if user_ids else first_user + k
        for pos, token in enumerate(t.strip() for t in journey.split(">")):
            m = _TOUCH.match(token)
            value = m.group("value")
            t = START + dt.timedelta(days=k, hours=pos)
            rows.append(
                (
                    event_id,
                    user_id,
                    t,
                    m.group("channel"),
                    "cpc",
                    None,
                    "conversion" if value is not None else "click",
                    float(value) if value is not None else None,
                    t,
                )
            )
            event_id += 1
    return rows


def touchpoints_df(spark, journeys: list[str], **kw):
    return spark.createDataFrame(touch_rows(journeys, **kw), schema=TOUCHPOINTS)
